SELECT feed_id, column_name, value = '' AS fails_untrimmed
FROM booking_feed
UNPIVOT (
    value FOR column_name IN (booking_id, user_id, hotel_name, room_type, payment_method, country)
)
WHERE trim(value, ' ') = ''
