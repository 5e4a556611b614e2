SELECT file_id, line_no, fiscal_period, txt['Program'] AS program, txt['FiscalYear'] AS fiscal_year,
       txt['FiscalQuarter'] AS fiscal_quarter, txt['partner'] AS partner, txt['SubscriberId'] AS subscriber_id,
       txt['Lcid'] AS lcid, txt['CrossSell_Manufacturer'] AS cross_sell_mfr, txt['Level_1'] AS level_1,
       txt['Level_2'] AS level_2, txt['Level_3'] AS level_3, txt['Level_4'] AS level_4,
       txt['ActionContext'] AS action_context, whole['Logos_served'] AS logos_served,
       whole['Hover_impression'] AS hover_impression,
       CASE WHEN isfinite(fraction['Hover_rate']::DOUBLE) THEN fraction['Hover_rate']::DOUBLE END AS hover_rate,
       whole['View_details'] AS view_details, whole['Add_to_cart'] AS add_to_cart,
       whole['Add_to_cart_qty'] AS add_to_cart_qty, whole['Add_to_cart_qty_base'] AS add_to_cart_qty_base
FROM {{new_records}}
JOIN {{required_columns}} USING (file_name)
WHERE file_name = 'ecomm.tsv' AND list_has_all(names, required)
