SELECT file_id, line_no,
       coalesce((2000 + TRY_CAST(regexp_extract(txt['Fiscal Year'], '^FY([0-9][0-9])$', 1) AS INT)) * 100
                + m.fiscal_month, 0) AS fiscal_period,
       txt['Program'] AS program, txt['Fiscal Year'] AS fiscal_year, txt['Fiscal Quarter'] AS fiscal_quarter,
       txt['Month'] AS month_label, txt['Partner Type'] AS partner_type, txt['User Country'] AS country_name,
       txt['Region'] AS sales_region, txt['Cross Sell SKU Mfr'] AS cross_sell_mfr, txt['1 - Product Type'] AS level_1,
       txt['2 - Product Version'] AS level_2, txt['3 - License/Product Type'] AS level_3,
       txt['4 - License Count/Yrs'] AS level_4, whole['Logos Served'] AS logos_served,
       whole['Hover Impressions'] AS hover_impression,
       CASE WHEN isfinite(fraction['Hover Rate']::DOUBLE) THEN fraction['Hover Rate']::DOUBLE END AS hover_rate,
       whole['View Details'] AS view_details, whole['Add to Cart'] AS add_to_cart,
       whole['Add to Cart Qty w/ Multiplier'] AS add_to_cart_qty, whole['Add to Cart Qty'] AS add_to_cart_qty_base,
       txt['Action Context'] AS action_context, txt['Subscriber ID'] AS subscriber_id, txt['LCID'] AS lcid,
       txt['Partner Name (Aggregated)'] AS partner_rollup, txt['Account Type'] AS account_type,
       txt['Unit Price'] AS unit_price, TRY_CAST(fraction['Total Revenue'] AS DECIMAL(38, 2)) AS total_revenue,
       txt['Concat'] AS concat_key, txt['Partner (Pre-aggregated)'] AS partner, txt['Delete?'] AS delete_flag,
       txt['DeleteTester'] AS delete_tester, txt['Stopped/NotLive'] AS stopped_not_live
FROM {{old_records}}
LEFT JOIN {{period_labels}} AS m
       ON regexp_replace(txt['Month'], '[="'']', '', 'g') IN (m.month_label, ltrim(m.month_label, '0'))
WHERE file_name = 'ecomm_raw.csv'
