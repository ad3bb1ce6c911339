WITH RECURSIVE links AS (
    SELECT c.user_id AS a, b.user_id AS b
    FROM ad_clicks c JOIN bookings b USING (booking_id)
    WHERE c.user_id <> b.user_id
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach (user_id, other) AS (
    SELECT a, a FROM edges
    UNION
    SELECT user_id, b FROM reach JOIN edges ON a = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
