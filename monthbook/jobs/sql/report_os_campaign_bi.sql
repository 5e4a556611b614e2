SELECT * EXCLUDE (product) FROM {{report_os_campaign}}
UNION ALL
SELECT 0, TRY_CAST(whole['month_num'] AS INT), TRY_CAST(whole['year'] AS INT), txt['Month'], txt['program'],
       txt['access_country_name'], txt['requested_language'], txt['partner_name'], txt['mfr_name'], txt['product_sku'],
       txt['ActionContext'], txt['Account'], whole['impression'], whole['interaction'], whole['viewport'],
       whole['Hover_impression'], whole['click'], whole['tab_navitation'], whole['feature_click']
FROM {{old_records}}
WHERE file_name = 'os_raw.csv'
