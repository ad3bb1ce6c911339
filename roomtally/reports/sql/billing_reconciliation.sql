WITH seen AS (
    SELECT partner_id, date_trunc('month', event_timestamp AT TIME ZONE 'UTC')::DATE AS month,
           sum(bid_amount_usd)::DECIMAL(20, 4) AS spend
    FROM ${stg_ad_impressions}
    GROUP BY ALL
),
charged AS (
    SELECT partner_id, date_trunc('month', charge_date)::DATE AS month,
           sum(coalesce(media_cost_usd, 0) - coalesce(credit_usd, 0))::DECIMAL(20, 2) AS billed
    FROM partner_charges
    GROUP BY ALL
)
SELECT partner_id, month, spend, billed,
       (coalesce(billed, 0) - coalesce(spend, 0))::DECIMAL(22, 4) AS difference,
       billed::DOUBLE / nullif(spend, 0)::DOUBLE AS ratio
FROM seen FULL JOIN charged USING (partner_id, month)
