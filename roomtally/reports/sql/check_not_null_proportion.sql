SELECT partner_id, (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_day, count(*) AS n_rows,
       count(loaded_at) / count(*) AS not_null_proportion
FROM ad_impressions
GROUP BY ALL
HAVING 20 * count(loaded_at) < 19 * count(*)
