SELECT fiscal_period, program, feed_month, fiscal_year, fiscal_month, month_text, mfr_name, partner, f.pn, model,
       access_country_name, requested_language, impression, interaction, hover_impression, view_details, add_to_cart
FROM logo_fact AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN product_map AS m ON m.pn IS NOT DISTINCT FROM f.pn
WHERE feed = 'console'
