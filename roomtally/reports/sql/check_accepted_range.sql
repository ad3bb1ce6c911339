SELECT 'inclusive' AS bounds, impression_id, bid_amount_usd
FROM ad_impressions WHERE bid_amount_usd < 0.05 OR bid_amount_usd > 5
UNION ALL
SELECT 'exclusive', impression_id, bid_amount_usd
FROM ad_impressions WHERE bid_amount_usd <= 0.05 OR bid_amount_usd >= 5
