SELECT impression_id AS ad_impression_id_raw, event_timestamp AS ad_event_timestamp_raw,
       partner_id AS ad_partner_id_raw, placement AS ad_placement_raw,
       hotel_name AS ad_hotel_name_raw, country AS ad_country_raw,
       bid_amount_usd AS ad_bid_amount_usd_raw
FROM ad_impressions
