SELECT click_id, impression_id, partner_id, placement, bid_amount_usd,
       epoch_us(click_timestamp) - epoch_us(impression_timestamp) AS delay_us, led_to_booking
FROM ${click_attribution}
WHERE delay_us BETWEEN 0 AND 300000000
