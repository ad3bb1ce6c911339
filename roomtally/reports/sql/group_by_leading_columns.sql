SELECT country, room_type, payment_method, count(*) AS n_rows,
       sum(total_price_usd)::DECIMAL(20, 2) AS total_price
FROM booking_feed
GROUP BY 1, 2, 3
