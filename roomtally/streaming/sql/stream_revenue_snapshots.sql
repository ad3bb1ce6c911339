SELECT message_id, hotel_name, count(*) OVER hotel AS hotel_bookings,
       sum(total_price_usd) OVER hotel AS hotel_revenue,
       sum(total_price_usd) OVER (ORDER BY received_at, message_id) AS total_revenue
FROM ${stream_valid_events}
WINDOW hotel AS (PARTITION BY hotel_name ORDER BY received_at, message_id)
