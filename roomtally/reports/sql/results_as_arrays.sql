SELECT coalesce(list(partner_id ORDER BY partner_id NULLS LAST), []) AS partner_ids,
       coalesce(list(n ORDER BY partner_id NULLS LAST), []) AS charge_counts,
       coalesce(list(tax ORDER BY partner_id NULLS LAST), []) AS tax_totals
FROM (
    SELECT partner_id, count(*) AS n, sum(tax_usd)::DECIMAL(20, 2) AS tax
    FROM partner_charges
    GROUP BY partner_id
)
