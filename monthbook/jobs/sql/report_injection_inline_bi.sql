SELECT * EXCLUDE (account_type) REPLACE (month_label[3:8] AS month_label, '' AS model) FROM {{report_injection_inline}}
UNION ALL
SELECT 0, TRY_CAST(whole['year'] AS INT), TRY_CAST(whole['month'] AS INT), regexp_replace(txt['mm'], '[="]', '', 'g'),
       txt['mfr_name'], txt['pn'], '', txt['partner'], txt['access_country_name'], txt['requested_language'],
       whole['inline_content_impressions'], whole['inline_content_viewport'], whole['inline_content_interactions'],
       txt['Url']
FROM {{old_records}}
WHERE file_name = 'injected_raw.csv' AND NOT starts_with(txt['partner'], '1Works')
