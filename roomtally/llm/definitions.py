"""DuckDB reference queries for the corpus jobs whose full output can be expressed in SQL.

The queries favour clarity over scalability. Tests compare each job's output against them.
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS own_size
    FROM texts
),
sizes AS (SELECT DISTINCT own_size AS size FROM split WHERE side = 'item' AND own_size > 0),
windows AS MATERIALIZED (
    SELECT side, id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM split JOIN sizes ON side = 'document' OR size = own_size
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.side = 'document' AND i.side = 'item'
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE side = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT doc_id, place, word, phrase IS NOT NULL
           AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
marked AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
