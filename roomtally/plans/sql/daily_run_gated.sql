WITH staging (step_name, n, status) AS (
    SELECT check_name, failures, if(passed, 'pass', 'fail') FROM ${staging_checks}
)
FROM ${daily_steps}
