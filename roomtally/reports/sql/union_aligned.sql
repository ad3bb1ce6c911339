SELECT * EXCLUDE (loaded_at, delivered_at, feed_id)
         REPLACE (total_price_usd::DOUBLE AS total_price_usd)
FROM (
    SELECT 'bookings' AS source_relation, * FROM bookings
    UNION ALL BY NAME SELECT 'booking_feed' AS source_relation, * FROM booking_feed
    UNION ALL BY NAME SELECT 'ad_clicks' AS source_relation, * FROM ad_clicks
)
WHERE event_timestamp IS NOT NULL
