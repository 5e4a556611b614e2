WITH imported AS (
    FROM {{import_master_history}}
), kept AS (
    SELECT file_id, line_no
    FROM (SELECT file_id, line_no, fiscal_period, row(*COLUMNS(* EXCLUDE (file_id, line_no))) AS content FROM imported)
    JOIN {{find_double_loaded_months}} USING (fiscal_period)
    QUALIFY (row_number() OVER (PARTITION BY content) - 1) % least_copies = 0
), old_master AS (
    SELECT imported.* EXCLUDE (file_id, line_no) REPLACE (0 AS fiscal_period, restated.partner_type AS partner_type)
    FROM imported
    JOIN kept USING (file_id, line_no)
    JOIN {{restate_unmapped_partners}} AS restated USING (file_id, line_no)
), new_master AS (
    FROM {{report_ecommerce_from_files}} WHERE fiscal_period > 0
), old_dashboard AS (
    SELECT *, TRY_CAST(regexp_extract(month_num, '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS month
    FROM {{report_ecommerce_bi}}
    WHERE fiscal_period = 0
)
SELECT 'master' AS history_name, * FROM (FROM old_master UNION ALL BY NAME FROM new_master)
UNION ALL BY NAME
SELECT 'dashboard' AS history_name, * EXCLUDE (month) REPLACE (
    IF(regexp_full_match(fiscal_year, 'FY[0-9][0-9]') AND month BETWEEN 1 AND 12,
       TRY_CAST(fiscal_year[3:] AS INT) + IF(month <= 6, 1999, 2000), calander_year) AS calander_year)
FROM old_dashboard
UNION ALL BY NAME
SELECT 'dashboard' AS history_name,
       * EXCLUDE (fiscal_quarter, month_label, action_context, subscriber_id, lcid, account_type, concat_key, partner,
                  delete_flag, delete_tester, stopped_not_live),
       (fiscal_period // 100 - (fiscal_period % 100 <= 6)::INT)::INT AS calander_year,
       month_label[3:4] AS month_num, month_label[6:8] AS month_text
FROM new_master
