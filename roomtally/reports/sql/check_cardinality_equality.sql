WITH a AS (SELECT user_id, count(*) AS num_rows FROM bookings GROUP BY user_id),
b AS (SELECT user_id, count(*) AS num_rows FROM booking_feed GROUP BY user_id)
SELECT 'bookings' AS side, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'booking_feed', * FROM (FROM b EXCEPT FROM a)
