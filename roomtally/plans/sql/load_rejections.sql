WITH lines AS (
    SELECT l.feed, r.fields, r.times FROM ad_feed_lines l LEFT JOIN ${csv_records} r USING (line_id)
),
reasons (table_name, reject_reason) AS (
    SELECT 'bookings', CASE
        WHEN booking_id IS NULL THEN 'booking_id'
        WHEN event_timestamp IS NULL THEN 'event_timestamp'
        WHEN user_id IS NULL THEN 'user_id'
        WHEN hotel_name IS NULL THEN 'hotel_name'
        WHEN room_type IS NULL THEN 'room_type'
        WHEN check_in_date IS NULL THEN 'check_in_date'
        WHEN check_out_date IS NULL THEN 'check_out_date'
        WHEN total_price_usd IS NULL THEN 'total_price_usd'
        WHEN payment_method IS NULL THEN 'payment_method'
        WHEN country IS NULL THEN 'country'
    END || ' is null'
    FROM booking_feed
    UNION ALL
    SELECT 'ad_impressions', CASE
        WHEN len(fields) IS DISTINCT FROM 8 THEN 'not a CSV record of 8 fields'
        WHEN fields[1] = '' THEN 'impression_id is empty'
        WHEN fields[2] = '' THEN 'event_timestamp is empty'
        WHEN times[2] IS NULL THEN 'event_timestamp is malformed'
        WHEN fields[3] = '' THEN 'partner_id is empty'
        WHEN fields[4] = '' THEN 'partner_name is empty'
        WHEN fields[5] = '' THEN 'placement is empty'
        WHEN fields[6] = '' THEN 'hotel_name is empty'
        WHEN fields[7] = '' THEN 'country is empty'
        WHEN fields[8] = '' THEN 'bid_amount_usd is empty'
        WHEN fields[8] NOT SIMILAR TO '-?\d{1,6}(\.\d{1,4})?' THEN 'bid_amount_usd is malformed'
    END
    FROM lines WHERE feed = 'impressions'
    UNION ALL
    SELECT 'ad_clicks', CASE
        WHEN len(fields) IS DISTINCT FROM 5 THEN 'not a CSV record of 5 fields'
        WHEN fields[1] = '' THEN 'click_id is empty'
        WHEN fields[2] = '' THEN 'impression_id is empty'
        WHEN fields[3] = '' THEN 'event_timestamp is empty'
        WHEN times[3] IS NULL THEN 'event_timestamp is malformed'
        WHEN fields[4] = '' THEN 'user_id is empty'
        WHEN fields[2] NOT IN (SELECT impression_id FROM ${load_raw_impressions})
            THEN 'impression_id is unknown'
    END
    FROM lines WHERE feed = 'clicks'
)
SELECT *, count(*) AS n_rows FROM reasons WHERE reject_reason IS NOT NULL GROUP BY ALL
