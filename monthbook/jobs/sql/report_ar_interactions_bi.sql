SELECT fiscal_period, feed_month, fiscal_year, month_label, mfr_name, pn, supplied_pn, access_country_name,
       requested_language, partner, action_name, asset, program, page_block, mobile, interactions, viewport_all
FROM {{report_ar_interactions}}
JOIN {{period_labels}} ON fiscal_month = fiscal_period % 100
UNION ALL
SELECT 0, TRY_CAST(whole['monthnum'] AS INT), TRY_CAST(whole['year'] AS INT), txt['Month'], txt['mfr_name'],
       txt['clean_mfr_pn'], txt['supplied_mfg_pn'], txt['access_country_name'], txt['requested_language'],
       txt['partner_name'], txt['ActionName'], txt['asset'], txt['Program'], txt['Block'], txt['Mobile'],
       whole['interaction_count'], whole['viewport_all']
FROM {{old_records}}
WHERE file_name = 'ar_bi.csv'
