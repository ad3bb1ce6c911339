WITH keys (name, value) AS (
    SELECT 'bookings.booking_id', booking_id FROM bookings
    UNION ALL SELECT 'ad_impressions.impression_id', impression_id FROM ad_impressions
    UNION ALL SELECT 'ad_clicks.click_id', click_id FROM ad_clicks
    UNION ALL SELECT 'stg_bookings.booking_id', booking_id FROM ${stg_bookings}
    UNION ALL SELECT 'stg_ad_impressions.impression_id', impression_id FROM ${stg_ad_impressions}
    UNION ALL SELECT 'stg_ad_clicks.click_id', click_id FROM ${stg_ad_clicks}
),
key_names (name) AS (
    VALUES ('bookings.booking_id'), ('ad_impressions.impression_id'), ('ad_clicks.click_id'),
           ('stg_bookings.booking_id'), ('stg_ad_impressions.impression_id'),
           ('stg_ad_clicks.click_id')
),
results AS (
    FROM ${key_failures}
    UNION ALL
    SELECT 'bookings.total_price_usd.not_null', count(*) FROM bookings WHERE total_price_usd IS NULL
    UNION ALL
    SELECT 'stg_bookings.payment_method.accepted_values', count(DISTINCT payment_method)
    FROM ${stg_bookings} WHERE payment_method NOT IN ('credit_card', 'paypal', 'debit_card')
    UNION ALL
    SELECT 'stg_bookings.room_type.accepted_values', count(DISTINCT room_type)
    FROM ${stg_bookings} WHERE room_type NOT IN ('Standard', 'Deluxe', 'Suite')
    UNION ALL
    SELECT 'stg_ad_clicks.impression_id.relationships', count(*)
    FROM ad_clicks ANTI JOIN ${stg_ad_impressions} USING (impression_id)
)
SELECT *, failures = 0 AS passed FROM results
