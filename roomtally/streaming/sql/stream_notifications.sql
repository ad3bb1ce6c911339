WITH period (us) AS (VALUES (604800000000))
SELECT message_id, booking_id, user_id, received_at AS sent_at,
       'Booking confirmed for user ' || left(user_id, 8) || '... at ' || hotel_name
           || ' checking in ' || check_in_date AS body
FROM ${accepted_events}
