FROM ad_impressions
UNION ALL
SELECT fields[1], times[2], fields[3], fields[4], fields[5], fields[6], fields[7],
       TRY_CAST(fields[8] AS DECIMAL(10, 4)), delivered_at
FROM ${csv_records}
WHERE feed = 'impressions' AND len(fields) = 8 AND NOT list_contains(fields, '')
  AND times[2] IS NOT NULL AND regexp_full_match(fields[8], '-?\d{1,6}(\.\d{1,4})?')
  AND fields[1] NOT IN (SELECT impression_id FROM ad_impressions)
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY delivered_at, line_id) = 1
