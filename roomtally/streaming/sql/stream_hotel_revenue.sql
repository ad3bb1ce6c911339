SELECT hotel_name, count(*) AS bookings, sum(total_price_usd) AS revenue
FROM ${stream_valid_events}
GROUP BY hotel_name
