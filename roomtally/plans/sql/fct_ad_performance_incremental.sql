WITH early_impressions AS (FROM ad_impressions WHERE loaded_at < '2024-03-01 12:00:00+00'),
early_clicks AS (FROM ad_clicks WHERE loaded_at < '2024-03-01 12:00:00+00'),
early_bookings AS (FROM bookings WHERE loaded_at < '2024-03-01 12:00:00+00'),
first_build AS (
    WITH ad_impressions AS (FROM early_impressions),
         ad_clicks AS (FROM early_clicks),
         bookings AS (FROM early_bookings)
    FROM ${fct_ad_performance}
),
recent_impressions AS (
    FROM ad_impressions
    WHERE event_timestamp AT TIME ZONE 'UTC' > (SELECT max(report_date) FROM first_build)
),
changes AS (WITH ad_impressions AS (FROM recent_impressions) FROM ${fct_ad_performance})
FROM first_build ANTI JOIN changes USING (performance_key)
UNION ALL
FROM changes
