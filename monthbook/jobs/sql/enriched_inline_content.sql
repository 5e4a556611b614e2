-- The inline report, with whether each row came from a late feed row.
SELECT fiscal_period, fiscal_year, month(report_month)::INT AS calendar_month, month_label, fiscal_month, month_text,
       mfr_name, f.pn, f.partner, program, access_country_name, requested_language, impressions, viewport,
       interactions, interacted, account_type, model, product AS category, sales_region,
       date_diff('month', report_month, landed_at::DATE) > 1 AS is_late
FROM inline_fact AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN partner_map AS p ON p.partner IS NOT DISTINCT FROM f.partner
LEFT JOIN product_map AS m ON m.pn IS NOT DISTINCT FROM f.pn
LEFT JOIN geo_map AS g ON g.country_name IS NOT DISTINCT FROM f.access_country_name
WHERE feed = 'inline'
