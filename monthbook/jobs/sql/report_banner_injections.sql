SELECT file_name[8] AS sponsor, fiscal_period, file_id, line_no, TRY_CAST(whole['Month'] AS INT) AS feed_month,
       TRY_CAST(IF(is_old, whole['Year'], fiscal_period // 100) AS INT) AS fiscal_year, txt['mfr_name'] AS mfr_name,
       txt['ClearMfPn'] AS pn, txt['partner_name'] AS partner, txt['access_country_name'] AS access_country_name,
       whole['Inj'] AS inj,
       coalesce(array_to_string([cell.key || '=' || cell.value FOR cell IN filled IF cell.key NOT IN
           ('Month', 'Year', 'mfr_name', 'ClearMfPn', 'partner_name', 'access_country_name', 'Inj')], '|'), '') AS extra
FROM {{delivered_records}}
WHERE is_current AND regexp_full_match(file_name, IF(is_old, 'banner_[abc]_raw\.csv', 'banner_[abc]\.tsv'))
