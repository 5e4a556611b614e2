-- Every line that is not broken, with maps from header name to its text, its whole number and its fractional number.
WITH named AS (
    SELECT *,
           [{key: name, value: cells[list_position(names, name)]}
            FOR name IN list_sort(list_distinct(names))] AS entries
    FROM {{split_lines}}
    WHERE is_data AND len(cells) <= len(names)
)
SELECT is_old, file_id, line_no, file_name, fiscal_period, delivery, is_current, names,
       list_filter(entries, lambda cell: cell.value NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
           'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS filled,
       map_from_entries(filled) AS txt,
       map_from_entries([{key: cell.key, value: TRY_CAST(split_part(cell.value, '.', 1) AS BIGINT)}
                         FOR cell IN filled IF regexp_full_match(cell.value, '-?[0-9]+(\.0)?')]) AS whole,
       map_from_entries([cell FOR cell IN filled IF regexp_full_match(cell.value, '-?[0-9]+(\.[0-9]+)?')]) AS fraction
FROM named
