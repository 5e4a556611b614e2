SELECT sponsor, fiscal_period, file_id, line_no, feed_month, fiscal_year, month_label, mfr_name, pn, partner,
       access_country_name, inj, extra
FROM {{report_banner_injections}}
JOIN {{period_labels}} ON fiscal_month = fiscal_period % 100
UNION ALL
SELECT file_name[8], 0, file_id, line_no, TRY_CAST(whole['MonthNum'] AS INT), TRY_CAST(whole['Year'] AS INT),
       txt['Month'], txt['mfr_name'], txt['ClearMfPn'], txt['partner_name'], txt['access_country_name'], whole['inj'],
       coalesce(array_to_string([cell.key || '=' || cell.value FOR cell IN filled IF cell.key NOT IN
           ('MonthNum', 'Year', 'Month', 'mfr_name', 'ClearMfPn', 'partner_name', 'access_country_name', 'inj')],
           '|'), '')
FROM {{old_records}}
WHERE regexp_full_match(file_name, 'banner_[abc]_bi\.csv')
