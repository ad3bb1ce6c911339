SELECT *, ${rounded_ctr} AS ctr, ${rounded_roas} AS roas
FROM (
    SELECT partner_id, count(DISTINCT impression_id) AS impressions, count(click_id) AS clicks,
           sum(bid_amount_usd)::DECIMAL(20, 4) AS spend,
           coalesce(sum(total_price_usd), 0)::DECIMAL(20, 2) AS revenue
    FROM ${impression_outcomes}
    GROUP BY partner_id
)
