WITH period (us) AS (VALUES (86400000000)),
counted AS ${accepted_events}
SELECT a.message_id, a.booking_id, a.user_id, count(*) AS bookings_last_hour,
       count(*) > 3 AS velocity_spike
FROM counted a JOIN counted b ON b.user_id = a.user_id
WHERE b.at_us > a.at_us - 3600000000 AND (b.at_us, b.message_id) <= (a.at_us, a.message_id)
GROUP BY ALL
