-- Not-null and unique failures of the enclosing query's key_names (name) and keys (name, value).
WITH counts AS (SELECT name, value, count(*) AS n FROM keys GROUP BY ALL)
SELECT name || '.not_null' AS check_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS failures
FROM key_names LEFT JOIN counts USING (name) GROUP BY name
UNION ALL
SELECT name || '.unique', count(value) FILTER (n > 1)
FROM key_names LEFT JOIN counts USING (name) GROUP BY name
