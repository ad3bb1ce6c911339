FROM booking_feed
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY delivered_at DESC, feed_id DESC) = 1
