SELECT fiscal_period, file_id, line_no, txt['pn'] AS pn, txt['partner'] AS partner, txt['Url'] AS url
FROM {{delivered_records}}
LEFT JOIN {{required_columns}} USING (file_name)
WHERE is_current
  AND IF(is_old, file_name = 'ar_url_raw.csv', file_name = 'ar_url.tsv' AND list_has_all(names, required))
