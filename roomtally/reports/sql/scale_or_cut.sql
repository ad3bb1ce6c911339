WITH totals AS (
    SELECT partner_id, placement, sum(bid_amount_usd)::DECIMAL(20, 4) AS spend,
           coalesce(sum(total_price_usd), 0)::DECIMAL(20, 2) AS revenue
    FROM ${impression_outcomes}
    GROUP BY ALL
),
overall AS (
    SELECT ${rounded_roas} FROM (SELECT sum(spend) AS spend, sum(revenue) AS revenue FROM totals)
),
pairs AS (SELECT *, ${rounded_roas} AS roas, (FROM overall) AS overall_roas FROM totals)
SELECT *, rank() OVER (ORDER BY roas DESC) AS rank,
       CASE WHEN spend = 0 THEN NULL WHEN roas >= overall_roas THEN 'scale' ELSE 'cut' END AS action
FROM pairs
