WITH files AS (
    SELECT fiscal_period, file_name, bool_or(line_no <> 1 AND line_text <> '') AS delivered
    FROM {{landed_lines}}
    WHERE is_current
    GROUP BY ALL
), expected AS (
    SELECT fiscal_period, unnest((SELECT list(file_name) FROM {{routed_files}})) AS file_name
    FROM (SELECT DISTINCT fiscal_period FROM files)
)
SELECT e.fiscal_period, e.file_name, IF(f.delivered IS NULL, 'absent', 'empty') AS problem,
       (SELECT max(d.fiscal_period) FROM files AS d
        WHERE d.delivered AND d.file_name = e.file_name AND d.fiscal_period < e.fiscal_period) AS last_delivered
FROM expected AS e
LEFT JOIN files AS f USING (fiscal_period, file_name)
WHERE f.delivered IS NOT true
