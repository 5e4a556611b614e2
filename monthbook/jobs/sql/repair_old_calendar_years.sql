SELECT file_id, line_no, txt['Fiscal Year'] AS fiscal_year, TRY_CAST(whole['Month_num'] AS INT) AS fiscal_month,
       TRY_CAST(whole['Calander Year'] AS INT) AS old_year,
       CASE WHEN regexp_full_match(fiscal_year, 'FY[0-9][0-9]') AND fiscal_month BETWEEN 1 AND 12
            THEN TRY_CAST(fiscal_year[3:] AS INT) + IF(fiscal_month <= 6, 1999, 2000)
            ELSE old_year END AS calander_year,
       calander_year IS DISTINCT FROM old_year AS changed
FROM {{old_records}}
WHERE file_name = 'ecomm_bi.csv'
