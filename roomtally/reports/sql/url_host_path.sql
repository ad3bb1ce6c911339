WITH visits AS (SELECT DISTINCT visit_id, [landing_url, referrer_url] AS urls FROM landing_visits),
parts AS (
    SELECT visit_id,
           [regexp_extract(url.replace('android-app://', '').replace('http://', '')
                              .replace('https://', ''), '^[^/?]*') FOR url IN urls] AS hosts,
           [CASE WHEN contains(rest, '/') THEN split_part(rest[strpos(rest, '/') + 1:], '?', 1)
                 WHEN contains(rest, '?') THEN ''
                 ELSE rest
            END FOR rest IN [url.replace('http://', '').replace('https://', '') FOR url IN urls]
           ] AS paths
    FROM visits
)
SELECT visit_id, hosts[1] AS landing_host, paths[1] AS landing_path,
       hosts[2] AS referrer_host, paths[2] AS referrer_path
FROM parts
