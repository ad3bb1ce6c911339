SELECT row_number() OVER (
           ORDER BY roas DESC, report_date, partner_id, partner_name, hotel_name, country, placement
       ) AS position,
       partner_id, partner_name, hotel_name, country, placement, report_date, spend, revenue, roas
FROM ${fct_ad_performance}
