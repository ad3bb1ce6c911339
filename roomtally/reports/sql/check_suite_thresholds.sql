WITH results (check_name, failures) AS (
    SELECT 'delivered_not_null', count(*) FROM booking_feed WHERE delivered_at IS NULL
    UNION ALL
    SELECT 'id_not_null', count(*) FROM booking_feed WHERE booking_id IS NULL
    UNION ALL
    SELECT 'id_unique', count(booking_id) FROM ${check_key_column}
    UNION ALL
    SELECT 'price_range', count(*)
    FROM booking_feed WHERE room_type = 'Suite' AND total_price_usd NOT BETWEEN 60 AND 1200
    UNION ALL
    SELECT 'same_row_count', abs(count(*) - (SELECT count(*) FROM bookings)) FROM booking_feed
)
SELECT *, CASE WHEN check_name = 'price_range'
                   THEN if(failures > 1000, 'error', if(failures > 10, 'warn', 'pass'))
               WHEN failures = 0 THEN 'pass'
               WHEN check_name = 'id_unique' THEN 'warn'
               ELSE 'error'
          END AS status
FROM results
