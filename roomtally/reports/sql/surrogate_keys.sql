SELECT DISTINCT feed_id,
       md5(array_to_string([coalesce(f, '_dbt_utils_surrogate_key_null_') FOR f IN fields], '-'))
           AS stay_key,
       md5(array_to_string([coalesce(f, '') FOR f IN fields], '-')) AS legacy_key
FROM (
    SELECT *, [user_id, hotel_name, check_in_date::VARCHAR, total_price_usd::VARCHAR] AS fields
    FROM booking_feed
)
