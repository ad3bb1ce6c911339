WITH a AS (SELECT hotel_name, count(*) AS count_a FROM bookings GROUP BY hotel_name),
b AS (SELECT hotel_name, count(*) AS count_b FROM booking_feed GROUP BY hotel_name)
SELECT hotel_name, count_a, count_b, abs(count_a - count_b) AS diff_count,
       CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END
           AS row_count_delta
FROM a FULL JOIN b USING (hotel_name)
