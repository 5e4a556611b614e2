SELECT fiscal_period, fiscal_year, feed_month, '="' || month_label || '"' AS month_label, mfr_name, f.pn, model,
       f.partner, account_type, access_country_name, requested_language, impressions, viewport, interactions, url
FROM inline_fact AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN partner_map AS p ON p.partner = f.partner
LEFT JOIN product_map AS m ON m.pn IS NOT DISTINCT FROM f.pn
WHERE feed = 'injected' AND NOT starts_with(f.partner, '1Works')
