WITH daily AS (
    SELECT partner_id, report_date, count(DISTINCT impression_id) AS shown, count(click_id) AS hit
    FROM ${impression_outcomes}
    GROUP BY ALL
),
calendar AS (
    SELECT partner_id,
           unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM daily
    GROUP BY partner_id
),
weeks AS (
    SELECT partner_id, report_date, shown, hit,
           coalesce(sum(shown) OVER week, 0)::BIGINT AS impressions,
           coalesce(sum(hit) OVER week, 0)::BIGINT AS clicks
    FROM calendar LEFT JOIN daily USING (partner_id, report_date)
    WINDOW week AS (PARTITION BY partner_id ORDER BY report_date ROWS 6 PRECEDING)
)
SELECT partner_id, report_date, coalesce(shown, 0) AS impressions, coalesce(hit, 0) AS clicks,
       rated.impressions AS impressions_7d, rated.clicks AS clicks_7d, ctr_7d
FROM (SELECT *, ${rounded_ctr} AS ctr_7d FROM weeks) rated
