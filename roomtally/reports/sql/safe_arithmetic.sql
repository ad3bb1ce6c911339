SELECT charge_id,
       (coalesce(media_cost_usd, 0) + coalesce(service_fee_usd, 0)
           + coalesce(tax_usd, 0))::DECIMAL(14, 2) AS gross_usd,
       (coalesce(media_cost_usd, 0) - coalesce(credit_usd, 0))::DECIMAL(14, 2) AS net_media_usd,
       media_cost_usd::DOUBLE / nullif(billed_impressions, 0) AS cost_per_impression
FROM partner_charges
