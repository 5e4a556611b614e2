-- The kept e-commerce rows of either origin after their lookups.
SELECT f.origin, f.fiscal_period, program, fiscal_year, fiscal_quarter, '="' || m.month_label || '"' AS month_label,
       coalesce(p.partner_type, 'Unmapped') AS partner_type, l.country_name, g.sales_region, cross_sell_mfr,
       level_1, level_2, level_3, level_4, logos_served, hover_impression, hover_rate, view_details,
       add_to_cart, add_to_cart_qty, add_to_cart_qty_base, action_context, subscriber_id, lcid,
       p.partner_rollup, p.account_type,
       CASE WHEN add_to_cart_qty > 0 THEN c.price END AS unit_price,
       CASE WHEN regexp_full_match(replace(replace(unit_price, '$', ''), ',', ''), '[0-9]+(\.[0-9][0-9]?)?')
            THEN add_to_cart_qty * TRY_CAST(replace(replace(unit_price, '$', ''), ',', '') AS DECIMAL(38, 2))
       END::DECIMAL(38, 2) AS total_revenue,
       concat_key, f.partner, '' AS delete_flag, '' AS delete_tester, '' AS stopped_not_live
FROM {{patched_ecommerce}} AS f
JOIN {{period_labels}} AS m ON m.fiscal_month = f.fiscal_period % 100
LEFT JOIN partner_map AS p ON p.partner IS NOT DISTINCT FROM f.partner
LEFT JOIN (FROM code_maps WHERE map_name = 'lcid') AS l ON l.map_key IS NOT DISTINCT FROM f.lcid
LEFT JOIN geo_map AS g ON g.country_name IS NOT DISTINCT FROM l.country_name
LEFT JOIN (FROM code_maps WHERE map_name = 'price') AS c ON c.map_key = f.concat_key
WHERE fate = 'kept'
