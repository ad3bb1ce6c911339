SELECT *, lag(event_day) OVER (PARTITION BY partner_id ORDER BY event_day) AS previous_day
FROM (
    SELECT DISTINCT partner_id, (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_day
    FROM ad_impressions
)
QUALIFY event_day <> previous_day + 1
