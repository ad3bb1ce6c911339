WITH slots AS (
    SELECT partner_id, lower(trim(placement, ' ')) AS placement, max(event_timestamp) AS most_recent
    FROM ad_impressions
    GROUP BY ALL
)
SELECT 'instant' AS mode, * FROM slots WHERE most_recent < '2024-03-13 06:00:00+00'
UNION ALL
SELECT 'date', * FROM slots WHERE most_recent < '2024-03-13 00:00:00+00'
