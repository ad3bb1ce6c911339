WITH ranked AS (
    SELECT hotel_name, count(*) AS n, count(*) FILTER (room_type = 'Penthouse') AS penthouses
    FROM bookings
    GROUP BY hotel_name
)
SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS booking_day, count(*) AS bookings,
       hotel_name AS top_hotel,
       (SELECT coalesce(first(hotel_name ORDER BY penthouses DESC, hotel_name), 'none')
        FROM ranked WHERE penthouses > 0) AS top_penthouse_hotel
FROM bookings
WHERE hotel_name = (SELECT first(hotel_name ORDER BY n DESC, hotel_name) FROM ranked)
GROUP BY 1, 3
