SELECT 'accepted_values' AS check_name, room_type AS value, count(*) AS n_records
FROM booking_feed WHERE room_type NOT IN ('Standard', 'Deluxe', 'Suite') GROUP BY room_type
UNION ALL
SELECT 'not_accepted_values', country, count(*)
FROM booking_feed WHERE country IN ('unknown', 'N/A', 'nowhere') GROUP BY country
