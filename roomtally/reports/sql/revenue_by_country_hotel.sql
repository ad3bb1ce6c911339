SELECT *, (sum(revenue) OVER (PARTITION BY country))::DECIMAL(20, 2) AS country_revenue,
       revenue::DOUBLE / nullif(country_revenue, 0)::DOUBLE AS share_of_country
FROM (
    SELECT country, hotel_name, count(*) AS converting_clicks,
           count(DISTINCT booking_id) AS bookings, sum(total_price_usd)::DECIMAL(20, 2) AS revenue
    FROM ${impression_outcomes}
    WHERE total_price_usd IS NOT NULL
    GROUP BY ALL
)
