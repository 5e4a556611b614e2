SELECT fiscal_period, file_id, line_no, TRY_CAST(whole['month'] AS INT) AS feed_month,
       TRY_CAST(IF(is_old, whole['year'], fiscal_period // 100) AS INT) AS fiscal_year, txt['partner'] AS partner,
       txt['pn'] AS pn, txt['access_country_name'] AS access_country_name, whole['impressions'] AS impressions,
       whole['interactions'] AS interactions,
       coalesce(array_to_string([cell.key || '=' || cell.value FOR cell IN filled IF cell.key NOT IN
           ('month', 'year', 'partner', 'pn', 'access_country_name', 'impressions', 'interactions')], '|'), '') AS extra
FROM {{delivered_records}}
WHERE is_current AND file_name = IF(is_old, 'publisher_raw.csv', 'publisher.tsv')
