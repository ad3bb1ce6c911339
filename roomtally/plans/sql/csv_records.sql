-- The delivered lines that are CSV records, with their fields and those fields read as times.
WITH split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw
    FROM ad_feed_lines
),
records AS (
    SELECT line_id, feed, delivered_at,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields
    FROM split
    WHERE array_to_string(raw, ',') = line
)
SELECT *, [
    if(regexp_full_match(f, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z'),
       TRY_CAST(f AS TIMESTAMPTZ), NULL)
    FOR f IN fields
] AS times
FROM records
