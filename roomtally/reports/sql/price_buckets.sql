SELECT CASE WHEN total_price_usd < 60 THEN 0
            WHEN total_price_usd >= 1200 THEN 13
            ELSE ((total_price_usd - 60) * 100)::BIGINT // 9500 + 1
       END::INTEGER AS bucket,
       count(*) AS n_rows, min(total_price_usd) AS min_price, max(total_price_usd) AS max_price
FROM booking_feed
GROUP BY 1
