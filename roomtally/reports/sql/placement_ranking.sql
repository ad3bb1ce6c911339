SELECT placement, count(DISTINCT impression_id) AS impressions, count(click_id) AS clicks,
       count(DISTINCT booking_id) AS bookings,
       rank() OVER (ORDER BY count(DISTINCT booking_id) DESC) AS rank
FROM ${impression_outcomes}
GROUP BY placement
