SELECT fiscal_period, feed_month, fiscal_year, mfr_name, f.pn, supplied_pn, coalesce(m.product, 'Other') AS category,
       coalesce(m.model, 'Unmapped') AS product, sales_region, access_country_name, requested_language, partner,
       action_name, asset, program, page_block, mobile, interactions, viewport_all
FROM inline_fact AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN geo_map AS g ON g.country_name IS NOT DISTINCT FROM f.access_country_name
LEFT JOIN product_map AS m ON m.pn IS NOT DISTINCT FROM f.pn
WHERE feed = 'ar' AND NOT coalesce(starts_with(partner, '1W'), false)
