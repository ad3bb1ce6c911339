WITH credited AS (
    SELECT impression_id, booking_revenue
    FROM ${click_attribution}
    WHERE booking_revenue IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY click_timestamp DESC, click_id DESC
    ) = 1
),
sales AS (
    SELECT impression_id, count(*) AS n, sum(booking_revenue) AS usd FROM credited GROUP BY 1
),
traffic AS (SELECT impression_id, count(*) AS n FROM ad_clicks GROUP BY 1),
totals AS (
    SELECT partner_id, partner_name, hotel_name, country, placement,
           (event_timestamp AT TIME ZONE 'UTC')::DATE AS report_date, count(*) AS impressions,
           coalesce(sum(traffic.n), 0)::BIGINT AS clicks,
           sum(bid_amount_usd)::DECIMAL(20, 4) AS spend,
           coalesce(sum(sales.n), 0)::BIGINT AS bookings,
           coalesce(sum(sales.usd), 0)::DECIMAL(20, 2) AS revenue
    FROM ${stg_ad_impressions}
    LEFT JOIN traffic USING (impression_id)
    LEFT JOIN sales USING (impression_id)
    GROUP BY ALL
)
SELECT *, ${rounded_roas} AS roas FROM totals
