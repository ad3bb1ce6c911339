SELECT if(booking_id IS NULL, 'not_null', 'unique') AS check_name, booking_id, count(*) AS n_records
FROM booking_feed
GROUP BY booking_id
HAVING booking_id IS NULL OR count(*) > 1
