SELECT user_id, hotel_name, check_in_date, count(*) AS n_records
FROM booking_feed
GROUP BY ALL
HAVING count(*) > 1
