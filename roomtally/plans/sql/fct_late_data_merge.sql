-- However the rows were spread over runs, the last run leaves the table of a full build.
FROM ${fct_ad_performance}
