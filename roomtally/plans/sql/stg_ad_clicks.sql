SELECT click_id, impression_id, event_timestamp, user_id, booking_id,
       booking_id IS NOT NULL AS led_to_booking, loaded_at
FROM ad_clicks
