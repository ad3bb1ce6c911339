SELECT stat_date, hotel_name, count(*) AS total_bookings, sum(total_price_usd) AS total_revenue,
       avg(total_price_usd) AS avg_price, max(total_price_usd) AS max_price
FROM ${warehouse_bookings}
WHERE stat_date IS NOT NULL
GROUP BY ALL
