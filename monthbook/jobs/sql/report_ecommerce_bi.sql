SELECT fiscal_period, program, fiscal_year,
       (fiscal_period // 100 - (fiscal_period % 100 <= 6)::INT)::INT AS calander_year,
       month_label[3:4] AS month_num, month_label[6:8] AS month_text, partner_type, country_name, sales_region,
       cross_sell_mfr, level_1, level_2, level_3, level_4, logos_served, hover_impression, hover_rate, view_details,
       add_to_cart, add_to_cart_qty, add_to_cart_qty_base, partner_rollup, unit_price, total_revenue
FROM {{report_ecommerce}}
UNION ALL
SELECT 0, txt['Program'], txt['Fiscal Year'], TRY_CAST(whole['Calander Year'] AS INT), txt['Month_num'],
       txt['Month_text'], txt['Partner Type'], txt['User Country'], txt['Region'], txt['Cross Sell SKU Mfr'],
       txt['1 - Product Type'], txt['2 - Product Version'], txt['3 - License/Product Type'],
       txt['4 - License Count/Yrs'], whole['Logos Served'], whole['Hover Impressions'],
       CASE WHEN isfinite(fraction['Hover Rate']::DOUBLE) THEN fraction['Hover Rate']::DOUBLE END,
       whole['View Details'], whole['Add to Cart'], whole['Add to Cart Qty w/ Multiplier'], whole['Add to Cart Qty'],
       txt['Partner Name (Aggregated)'], txt['Unit Price'], TRY_CAST(fraction['Total Revenue'] AS DECIMAL(38, 2))
FROM {{old_records}}
WHERE file_name = 'ecomm_bi.csv'
