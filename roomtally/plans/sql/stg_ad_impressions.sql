SELECT impression_id, event_timestamp, partner_id, trim(partner_name, ' ') AS partner_name,
       lower(trim(placement, ' ')) AS placement, trim(hotel_name, ' ') AS hotel_name,
       trim(country, ' ') AS country, bid_amount_usd, loaded_at
FROM ad_impressions
WHERE bid_amount_usd >= 0
