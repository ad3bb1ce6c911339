SELECT md5(concat_ws('-', partner_id, hotel_name, placement, report_date)) AS performance_key,
       partner_id, partner_name, hotel_name, country, placement, report_date, impressions, clicks,
       ${rounded_ctr} AS ctr, spend, bookings, revenue, ${rounded_roas} AS roas
FROM (
    SELECT partner_id, partner_name, hotel_name, country, placement, report_date,
           count(DISTINCT impression_id) AS impressions, count(click_id) AS clicks,
           sum(bid_amount_usd)::DECIMAL(20, 4) AS spend, count(DISTINCT booking_id) AS bookings,
           coalesce(sum(total_price_usd), 0)::DECIMAL(20, 2) AS revenue
    FROM ${impression_outcomes}
    GROUP BY ALL
)
