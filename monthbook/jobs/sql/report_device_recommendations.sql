SELECT fiscal_period, feed_month, fiscal_year, '''' || month_label AS month_label, program, access_country_name,
       requested_language, f.partner, skey, account_type, mfr_name, f.pn, product, cross_sell_mfr, cross_sell_pn,
       title, price, impression, interaction, viewport, view_details, add_to_cart
FROM logo_fact AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN partner_map AS p ON p.partner IS NOT DISTINCT FROM f.partner
LEFT JOIN product_map AS m ON m.pn IS NOT DISTINCT FROM f.pn
WHERE feed = 'device'
