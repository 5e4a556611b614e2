WITH master AS (
    FROM {{import_master_history}}
), stored(column_name, lookup_key, stored_value, total_revenue) AS (
    SELECT 'partner_rollup', partner, partner_rollup, total_revenue FROM master
    UNION ALL SELECT 'partner_type', partner, partner_type, total_revenue FROM master
    UNION ALL SELECT 'account_type', partner, account_type, total_revenue FROM master
    UNION ALL SELECT 'country_name', lcid, country_name, total_revenue FROM master
    UNION ALL SELECT 'sales_region', country_name, sales_region, total_revenue FROM master
), entries(name, key, value) AS (
    SELECT 'partner_rollup', partner, partner_rollup FROM partner_map
    UNION ALL SELECT 'partner_type', partner, coalesce(partner_type, 'Unmapped') FROM partner_map
    UNION ALL SELECT 'account_type', partner, account_type FROM partner_map
    UNION ALL SELECT 'country_name', map_key, country_name FROM code_maps WHERE map_name = 'lcid'
    UNION ALL SELECT 'sales_region', country_name, sales_region FROM geo_map
), present AS (
    SELECT name, IF(key IN tokens, NULL, key) AS key, IF(value IN tokens, NULL, value) AS value
    FROM entries, (SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                           '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS tokens)
), unconfirmed AS (
    SELECT column_name, lookup_key, stored_value, count(*) AS row_count, coalesce(sum(total_revenue), 0) AS revenue
    FROM stored
    ANTI JOIN present ON name = column_name AND key IS NOT DISTINCT FROM lookup_key
                     AND value IS NOT DISTINCT FROM stored_value
    GROUP BY ALL
)
SELECT unconfirmed.*, min(value) AS present_value
FROM unconfirmed JOIN present ON name = column_name AND key IS NOT DISTINCT FROM lookup_key
GROUP BY ALL
