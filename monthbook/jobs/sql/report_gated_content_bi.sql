SELECT * FROM {{report_gated_content}}
UNION ALL
SELECT 0, txt['month num'], TRY_CAST(whole['fiscal year'] AS INT), txt['Month'], txt['topic_id'], txt['topic_name'],
       txt['access_country_name'], txt['requested_language'], txt['partner_name'], whole['download']
FROM {{old_records}}
WHERE file_name = 'gated_bi.csv'
