SELECT md5(hotel_name) AS hotel_id, hotel_name, country, count(*) AS total_bookings,
       sum(total_price_usd)::DECIMAL(20, 2) AS total_revenue,
       ((((sum(total_price_usd) * 200)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(12, 0)
           * 0.01)::DECIMAL(12, 2) AS avg_booking_value,
       ((sign(sum(nights)) * ((20 * abs(sum(nights)) + count(*)) // (2 * count(*))))::DECIMAL(12, 0)
           * 0.1)::DECIMAL(12, 1) AS avg_nights,
       count(DISTINCT user_id) AS unique_guests,
       min(event_timestamp) AS first_booking_at, max(event_timestamp) AS last_booking_at
FROM ${stg_bookings}
GROUP BY hotel_name, country
