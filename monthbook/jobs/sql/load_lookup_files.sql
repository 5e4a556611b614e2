WITH loaded AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
               'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN COLUMNS(*) END
    FROM {{lookup_entries}}
)
SELECT *, count(*) OVER (PARTITION BY lookup, lookup_key) AS key_rows FROM loaded
