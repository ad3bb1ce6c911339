SELECT c.click_id, c.impression_id, c.event_timestamp AS click_timestamp, c.user_id, c.booking_id,
       c.led_to_booking, i.partner_id, i.partner_name, i.placement, i.hotel_name, i.country,
       i.bid_amount_usd, i.event_timestamp AS impression_timestamp,
       b.total_price_usd AS booking_revenue, b.room_type, b.payment_method
FROM ${stg_ad_clicks} c
JOIN ${stg_ad_impressions} i ON i.impression_id = c.impression_id
LEFT JOIN ${stg_bookings} b ON b.booking_id = c.booking_id
