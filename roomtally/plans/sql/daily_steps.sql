-- The steps of a daily run, given the enclosing query's staging (step_name, n, status).
WITH later (step_name, n, status) AS (
    SELECT 'build.fct_ad_performance', count(*), 'built' FROM ${fct_ad_performance}
    UNION ALL SELECT 'build.dim_hotels', count(*), 'built' FROM ${dim_hotels}
    UNION ALL SELECT 'build.dim_partners', count(*), 'built' FROM ${dim_partners}
    UNION ALL SELECT check_name, failures, if(passed, 'pass', 'fail') FROM ${mart_checks}
)
FROM staging
UNION ALL
SELECT step_name, if(stopped, NULL, n), if(stopped, 'skipped', status)
FROM (SELECT *, EXISTS (FROM staging s WHERE s.status = 'fail') AS stopped FROM later)
