SELECT message_id, received_at, j ->> 'booking_id' AS booking_id,
       j ->> 'timestamp' AS event_timestamp, j ->> 'user_id' AS user_id,
       j ->> 'hotel_name' AS hotel_name, j ->> 'room_type' AS room_type,
       j ->> 'check_in_date' AS check_in_date, j ->> 'check_out_date' AS check_out_date,
       TRY_CAST(j ->> 'total_price_usd' AS DOUBLE) AS total_price_usd,
       j ->> 'payment_method' AS payment_method, j ->> 'country_of_user' AS country_of_user
FROM ${checked_messages}
WHERE bad_fields = ''
