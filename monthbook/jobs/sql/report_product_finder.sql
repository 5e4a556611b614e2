SELECT fiscal_period, file_id, line_no, TRY_CAST(whole['month'] AS INT) AS feed_month,
       TRY_CAST(whole['yr'] AS INT) AS feed_year, txt['subscriberid'] AS subscriber_id, txt['partner'] AS partner,
       txt['Country'] AS country, txt['Action'] AS finder_action, txt['Steps'] AS finder_steps,
       txt['Steps_selected'] AS steps_selected, txt['Conversion_MFR'] AS conversion_mfr,
       txt['Conversion_PN'] AS conversion_pn, whole['EventCount'] AS event_count
FROM {{delivered_records}}
LEFT JOIN {{required_columns}} USING (file_name)
WHERE is_current AND IF(is_old, file_name = 'product_finder_raw.csv',
                        file_name = 'product_finder.tsv' AND list_has_all(names, required))
