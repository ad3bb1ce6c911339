SELECT partner_id, partner_name, count(*) AS total_impressions,
       sum(bid_amount_usd)::DECIMAL(20, 4) AS total_spend,
       ((((sum(bid_amount_usd) * 20000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(12, 0)
           * 0.0001)::DECIMAL(12, 4) AS avg_bid,
       count(DISTINCT placement) AS placements_used,
       count(DISTINCT hotel_name) AS hotels_advertised,
       min(event_timestamp) AS first_impression_at, max(event_timestamp) AS last_impression_at
FROM ${stg_ad_impressions}
GROUP BY partner_id, partner_name
