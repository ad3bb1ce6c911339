SELECT * REPLACE (
    nullif(booking_id, '') AS booking_id, nullif(user_id, '') AS user_id,
    nullif(hotel_name, '') AS hotel_name, nullif(room_type, '') AS room_type,
    nullif(payment_method, '') AS payment_method, nullif(country, '') AS country
)
FROM booking_feed
