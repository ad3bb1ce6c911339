SELECT 'day' AS scope, (event_timestamp AT TIME ZONE 'UTC')::DATE AS click_day, count(*) AS n_rows
FROM ad_clicks GROUP BY 2 HAVING count(booking_id) = 0
UNION ALL
SELECT 'table', NULL, count(*) FROM ad_clicks HAVING count(booking_id) = 0
