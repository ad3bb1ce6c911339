SELECT partner_id, (event_timestamp AT TIME ZONE 'UTC')::DATE AS report_date,
       sum(if(placement = 'results_top', bid_amount_usd, 0))::DECIMAL(20, 4) AS spend_results_top,
       sum(if(placement = 'property_page', bid_amount_usd, 0))::DECIMAL(20, 4)
           AS spend_property_page,
       sum(if(placement = 'map_pin', bid_amount_usd, 0))::DECIMAL(20, 4) AS spend_map_pin,
       count(DISTINCT hotel_name) FILTER (placement = 'results_top') AS results_top_hotels,
       count(DISTINCT hotel_name) FILTER (placement = 'property_page') AS property_page_hotels,
       count(DISTINCT hotel_name) FILTER (placement = 'map_pin') AS map_pin_hotels
FROM ${stg_ad_impressions}
GROUP BY ALL
