SELECT (row_number() OVER (ORDER BY count(*) DESC, hotel_name))::INTEGER AS position,
       hotel_name AS value, count(*) AS n_rows
FROM ad_impressions
WHERE bid_amount_usd > 0
GROUP BY hotel_name
QUALIFY position <= 20
UNION ALL
SELECT 1, 'none', 0 WHERE NOT EXISTS (FROM ad_impressions WHERE bid_amount_usd > 0)
