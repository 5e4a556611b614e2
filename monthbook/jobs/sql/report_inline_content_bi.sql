SELECT * EXCLUDE (account_type, model, category, sales_region) FROM {{report_inline_content}}
UNION ALL
SELECT 0, TRY_CAST(whole['year'] AS INT), TRY_CAST(whole['monthcalendarnum'] AS INT), txt['nnmmm'],
       TRY_CAST(whole['monthnum'] AS INT), txt['monthtext'], txt['mfr_name'], txt['pn'], txt['partner'], txt['program'],
       txt['access_country_name'], txt['requested_language'], whole['Impressions'], whole['Viewport'],
       whole['Interactions'], whole['Interacted']
FROM {{old_records}}
WHERE file_name = 'inline_bi.csv'
