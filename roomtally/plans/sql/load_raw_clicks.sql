FROM ad_clicks
UNION ALL
SELECT fields[1], fields[2], times[3], fields[4], nullif(fields[5], ''), delivered_at
FROM ${csv_records}
WHERE feed = 'clicks' AND len(fields) = 5 AND NOT list_contains(fields[:4], '')
  AND times[3] IS NOT NULL
  AND fields[2] IN (SELECT impression_id FROM ${load_raw_impressions})
  AND fields[1] NOT IN (SELECT click_id FROM ad_clicks)
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY delivered_at, line_id) = 1
