WITH places AS (
    SELECT DISTINCT visit_id, hotel_no, radians(v.latitude) AS a, radians(h.latitude) AS b,
           radians(h.longitude) - radians(v.longitude) AS turn
    FROM landing_visits v LEFT JOIN hotels h USING (hotel_no)
)
SELECT visit_id, hotel_no,
       CASE WHEN isfinite(a + b + turn) THEN 2 * 3961 * asin(sqrt(
           least(sin((b - a) / 2) ^ 2 + cos(a) * cos(b) * sin(turn / 2) ^ 2, 1)
       )) END AS miles,
       miles * 1.60934 AS km
FROM places
