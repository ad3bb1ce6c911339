WITH staging (step_name, n, status) AS (
    SELECT check_name, failures,
           CASE WHEN passed THEN 'pass'
                WHEN regexp_matches(check_name, 'accepted_values|relationships') THEN 'warn'
                ELSE 'fail'
           END
    FROM ${staging_checks}
)
FROM ${daily_steps}
