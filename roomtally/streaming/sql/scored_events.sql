WITH period (us) AS (VALUES (86400000000)),
gaps AS (
    SELECT *, at_us - lag(at_us) OVER (PARTITION BY user_id ORDER BY at_us, message_id) AS gap_us
    FROM ${accepted_events}
),
streaks AS (
    SELECT *, count(*) FILTER (gap_us >= 3600000000) OVER history AS streak
    FROM gaps
    WINDOW history AS (PARTITION BY user_id ORDER BY at_us, message_id)
)
SELECT *, total_price_usd AS price,
       row_number() OVER (
           PARTITION BY user_id, streak ORDER BY at_us, message_id
       ) AS user_booking_count,
       CASE WHEN price > 600 AND user_booking_count > 3 THEN '["high_value", "velocity_spike"]'
            WHEN price > 600 THEN '["high_value"]'
            WHEN user_booking_count > 3 THEN '["velocity_spike"]'
            ELSE '[]'
       END AS reasons,
       if(reasons = '[]', 'LOW', 'HIGH') AS risk
FROM streaks
