-- The operating-system campaign after its lookups, unnamed partners included.
SELECT fiscal_period, feed_month, fiscal_year, '''' || month_label AS month_label, program, access_country_name,
       requested_language, f.partner, mfr_name, f.pn, action_context, account_type, product, impression, interaction,
       viewport, hover_impression, click, tab_navitation, feature_click
FROM logo_fact AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN partner_map AS p ON p.partner IS NOT DISTINCT FROM f.partner
LEFT JOIN product_map AS m ON m.pn IS NOT DISTINCT FROM f.pn
WHERE feed = 'os'
