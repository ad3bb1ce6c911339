WITH mart_keys (check_name, key) AS (
    SELECT 'fct_ad_performance.performance_key.unique', performance_key FROM ${fct_ad_performance}
    UNION ALL SELECT 'dim_hotels.hotel_id.unique', hotel_id FROM ${dim_hotels}
    UNION ALL SELECT 'dim_partners.partner_id.unique', partner_id FROM ${dim_partners}
)
SELECT check_name, key, count(*) AS n_records FROM mart_keys GROUP BY ALL HAVING n_records > 1
