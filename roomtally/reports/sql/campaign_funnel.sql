WITH funnel AS (
    SELECT DISTINCT utm_source, utm_campaign, visit_id, c.click_id, b.booking_id, total_price_usd
    FROM landing_visits v
    JOIN ${url_parameters} USING (visit_id)
    LEFT JOIN ad_clicks c ON c.click_id = v.click_id
    LEFT JOIN ${stg_bookings} b ON b.booking_id = c.booking_id
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY utm_source, utm_campaign, booking_id) AS nth
    FROM funnel
)
SELECT utm_source, utm_campaign, count(*) AS visits, count(DISTINCT click_id) AS clicks,
       count(DISTINCT booking_id) AS bookings,
       coalesce(sum(total_price_usd) FILTER (nth = 1), 0)::DECIMAL(20, 2) AS revenue
FROM numbered
GROUP BY ALL
