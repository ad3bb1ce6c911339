-- The valid events that are left when repeats are suppressed for the enclosing query's period (us).
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, epoch_us(received_at) AS at_us,
           row_number() OVER (PARTITION BY booking_id ORDER BY received_at, message_id) AS delivery
    FROM ${stream_valid_events}
),
accepted (booking_id, delivery, at_us) AS (
    SELECT booking_id, delivery, at_us FROM numbered WHERE delivery = 1
    UNION ALL
    SELECT n.booking_id, min(n.delivery), min(n.at_us)
    FROM accepted a JOIN numbered n ON n.booking_id = a.booking_id
    WHERE n.at_us >= a.at_us + (SELECT us FROM period)
    GROUP BY n.booking_id
)
FROM numbered SEMI JOIN accepted USING (booking_id, delivery)
