-- One row per click of a staged impression, or one for the impression if it has none.
SELECT i.*, (i.event_timestamp AT TIME ZONE 'UTC')::DATE AS report_date,
       c.click_id, c.booking_id, b.total_price_usd
FROM ${stg_ad_impressions} i
LEFT JOIN ad_clicks c ON c.impression_id = i.impression_id
LEFT JOIN ${stg_bookings} b ON b.booking_id = c.booking_id
