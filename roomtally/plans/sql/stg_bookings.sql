SELECT booking_id, event_timestamp, user_id, trim(hotel_name, ' ') AS hotel_name, room_type,
       check_in_date, check_out_date, (check_out_date - check_in_date)::INTEGER AS nights,
       total_price_usd, lower(trim(payment_method, ' ')) AS payment_method,
       trim(country, ' ') AS country, loaded_at
FROM bookings
WHERE total_price_usd >= 0
