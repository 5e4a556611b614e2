WITH headers AS (
    SELECT *, [name FOR name IN list_sort(required) IF NOT coalesce(list_contains(names, name), false)] AS missing
    FROM {{split_lines}}
    JOIN {{required_columns}} USING (file_name)
    WHERE NOT is_old AND is_current AND line_no = 1
)
SELECT file_id, fiscal_period, file_name, coalesce(len(names), 0)::INT AS column_count,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, len(missing) = 0 AS accepted
FROM headers
