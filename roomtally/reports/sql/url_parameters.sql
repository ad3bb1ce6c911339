WITH visits AS (
    SELECT DISTINCT visit_id, [
        nullif(split_part(split_part(landing_url, name || '=', 2), '&', 1), '')
        FOR name IN ['utm_source', 'utm_medium', 'utm_campaign', 'ref']
    ] AS found
    FROM landing_visits
)
SELECT visit_id, found[1] AS utm_source, found[2] AS utm_medium, found[3] AS utm_campaign,
       found[4] AS ref
FROM visits
