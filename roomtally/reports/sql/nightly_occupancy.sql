SELECT hotel_name, country, night::DATE AS night, count(*) AS rooms,
       sum(total_price_usd::DOUBLE / nights) AS revenue
FROM (
    SELECT *, unnest(range(check_in_date, check_out_date, INTERVAL 1 DAY)) AS night
    FROM ${stg_bookings}
)
GROUP BY ALL
