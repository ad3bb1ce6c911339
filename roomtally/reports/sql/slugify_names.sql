SELECT hotel_name,
       lower(hotel_name).regexp_replace('[ -]+', '_', 'g').regexp_replace('[^a-z0-9_]', '', 'g')
           .regexp_replace('^([0-9])', '_\1') AS slug,
       count(*) AS n_rows
FROM ad_impressions
GROUP BY hotel_name
