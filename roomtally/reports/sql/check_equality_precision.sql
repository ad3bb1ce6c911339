WITH a AS (SELECT booking_id, round(total_price_usd, 1) AS total_price_usd FROM bookings),
b AS (SELECT booking_id, round(total_price_usd, 1) AS total_price_usd FROM booking_feed)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
