SELECT 'stay_positive' AS rule, feed_id, booking_id
FROM booking_feed WHERE check_out_date <= check_in_date
UNION ALL
SELECT 'suite_priced', feed_id, booking_id
FROM booking_feed WHERE room_type = 'Suite' AND total_price_usd < 100
UNION ALL
SELECT 'payment_clean', feed_id, booking_id
FROM booking_feed WHERE payment_method <> lower(trim(payment_method, ' '))
