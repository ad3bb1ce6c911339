SELECT 'bid_amount_usd' AS column_name, partner_id, min(bid_amount_usd)::DECIMAL(14, 4) AS value,
       count(*) AS n_rows
FROM ad_impressions GROUP BY partner_id HAVING count(DISTINCT bid_amount_usd) = 1
UNION ALL
SELECT 'service_fee_usd', partner_id, min(service_fee_usd), count(*)
FROM partner_charges GROUP BY partner_id HAVING count(DISTINCT service_fee_usd) = 1
