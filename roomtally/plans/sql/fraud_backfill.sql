WITH gaps AS (
    SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER history AS gap_us
    FROM ${stg_bookings}
    WINDOW history AS (PARTITION BY user_id ORDER BY event_timestamp, booking_id)
),
streaks AS (
    SELECT *, count(*) FILTER (gap_us >= 3600000000) OVER history AS streak
    FROM gaps
    WINDOW history AS (PARTITION BY user_id ORDER BY event_timestamp, booking_id)
)
SELECT booking_id, user_id,
       row_number() OVER (
           PARTITION BY user_id, streak ORDER BY event_timestamp, booking_id
       ) AS user_booking_count,
       total_price_usd > 600 AS high_value, user_booking_count > 3 AS velocity_spike,
       if(high_value OR velocity_spike, 'HIGH', 'LOW') AS risk
FROM streaks
