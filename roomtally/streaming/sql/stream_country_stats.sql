SELECT stat_date, country_of_user AS country, count(*) AS booking_count,
       sum(total_price_usd) AS total_revenue
FROM ${warehouse_bookings}
WHERE stat_date IS NOT NULL
GROUP BY ALL
