WITH a AS (SELECT * EXCLUDE (loaded_at) FROM bookings),
b AS (SELECT * EXCLUDE (feed_id, delivered_at) FROM booking_feed)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
