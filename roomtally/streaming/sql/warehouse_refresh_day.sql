SELECT stat_date, hotel_name, count(*) AS total_bookings, sum(total_price_usd) AS total_revenue,
       avg(total_price_usd) AS avg_price, max(total_price_usd) AS max_price
FROM ${warehouse_bookings}
WHERE stat_date = '2024-03-01' OR stat_date IS NOT NULL AND received_at < '2024-03-01 12:00:00+00'
GROUP BY ALL
