-- Every line in the landing area with the period of its folder, if that is valid, and whether the line is current.
SELECT *,
       CASE WHEN regexp_full_match(folder, '([1-9]|1[012])-[1-9][0-9][0-9][0-9]')
            THEN TRY_CAST(split_part(folder, '-', 2) AS INT) * 100 + TRY_CAST(split_part(folder, '-', 1) AS INT)
       END AS fiscal_period,
       fiscal_period IS NOT NULL AND delivery = max(delivery) OVER (PARTITION BY folder, file_name) AS is_current
FROM drop_lines
