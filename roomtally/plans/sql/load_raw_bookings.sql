FROM bookings
UNION ALL
SELECT * EXCLUDE (feed_id, delivered_at), delivered_at
FROM (FROM booking_feed WHERE COLUMNS(*) IS NOT NULL) ANTI JOIN bookings USING (booking_id)
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY delivered_at, feed_id) = 1
