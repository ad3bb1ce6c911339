FROM (
    SELECT charge_id, partner_id, COLUMNS(* EXCLUDE (charge_id, partner_id, charge_date))::VARCHAR
    FROM partner_charges
)
UNPIVOT INCLUDE NULLS (
    value FOR field_name IN (
        billed_impressions, media_cost_usd, service_fee_usd, tax_usd, credit_usd, is_final
    )
)
