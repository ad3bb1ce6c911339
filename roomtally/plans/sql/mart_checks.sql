WITH fact AS ${fct_ad_performance},
keys (name, value) AS (
    SELECT 'fct_ad_performance.performance_key', performance_key FROM fact
    UNION ALL SELECT 'dim_hotels.hotel_id', hotel_id FROM ${dim_hotels}
    UNION ALL SELECT 'dim_partners.partner_id', partner_id FROM ${dim_partners}
),
key_names (name) AS (
    VALUES ('fct_ad_performance.performance_key'), ('dim_hotels.hotel_id'),
           ('dim_partners.partner_id')
),
results AS (
    FROM ${key_failures}
    UNION ALL
    SELECT 'dim_hotels.hotel_name.not_null', count(*) FROM ${dim_hotels} WHERE hotel_name IS NULL
    UNION ALL
    SELECT 'fct_ad_performance.ctr.accepted_range', count(*) FROM fact WHERE ctr < 0 OR ctr > 1
    UNION ALL
    SELECT 'fct_ad_performance.revenue.accepted_range', count(*) FROM fact WHERE revenue < 0
    UNION ALL
    SELECT 'fct_ad_performance.roas.accepted_range', count(*) FROM fact WHERE roas < 0
)
SELECT *, failures = 0 AS passed FROM results
