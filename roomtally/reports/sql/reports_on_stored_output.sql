WITH loaded_bookings AS MATERIALIZED ${load_raw_bookings},
loaded_impressions AS MATERIALIZED ${load_raw_impressions},
loaded_clicks AS MATERIALIZED ${load_raw_clicks}
FROM (
    WITH bookings AS (FROM loaded_bookings),
         ad_impressions AS (FROM loaded_impressions),
         ad_clicks AS (FROM loaded_clicks)
    SELECT 'roas_leaderboard' AS report, * FROM ${roas_leaderboard}
    UNION ALL BY NAME SELECT 'scale_or_cut' AS report, * FROM ${scale_or_cut}
    UNION ALL BY NAME SELECT 'hotel_ad_share' AS report, * FROM ${hotel_ad_share}
    UNION ALL BY NAME SELECT 'mart_checks' AS report, * FROM ${mart_checks}
)
