SELECT click_id, booking_id
FROM ad_clicks ANTI JOIN ${stg_bookings} USING (booking_id)
WHERE booking_id <> ''
