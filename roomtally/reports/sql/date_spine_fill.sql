WITH grains (grain, step) AS (
    VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY), ('month', INTERVAL 1 MONTH)
),
periods AS (
    SELECT *, unnest(range(TIMESTAMP '2023-12-15', TIMESTAMP '2024-03-15', step)) AS starts
    FROM grains
),
cells AS (
    SELECT *, unnest((SELECT list(DISTINCT partner_id) FROM ad_impressions)) AS partner_id
    FROM periods
),
shown AS (SELECT *, event_timestamp AT TIME ZONE 'UTC' AS shown_at FROM ${stg_ad_impressions})
SELECT grain, starts AT TIME ZONE 'UTC' AS period_start, c.partner_id,
       count(impression_id) AS impressions,
       coalesce(sum(bid_amount_usd), 0)::DECIMAL(20, 4) AS spend
FROM cells c
LEFT JOIN shown s ON s.partner_id = c.partner_id AND shown_at >= starts AND shown_at < starts + step
GROUP BY ALL
