WITH ads AS (
    SELECT hotel_name, country, sum(spend) AS spend, sum(revenue) AS revenue
    FROM ${fct_ad_performance}
    GROUP BY ALL
)
SELECT hotel_name, country, hotel_id, total_bookings, total_revenue,
       coalesce(spend, 0)::DECIMAL(20, 4) AS ad_spend,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS ad_revenue,
       ad_revenue::DOUBLE / nullif(total_revenue, 0)::DOUBLE AS ad_share
FROM ${dim_hotels}
FULL JOIN ads USING (hotel_name, country)
