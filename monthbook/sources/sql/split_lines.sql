-- Every line of extracts and old histories with its cells and the names of its header; either is null if badly quoted.
WITH lines AS (
    SELECT false AS is_old, file_id, line_no, file_name, fiscal_period, delivery, is_current, line_text
    FROM {{landed_lines}}
    UNION ALL
    SELECT true, file_id, line_no, file_name, 0, 1, true, line_text FROM master_lines
), bare AS (
    SELECT *, CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:] ELSE line_text END AS line
    FROM lines
), raw AS (
    SELECT *,
           CASE WHEN is_old AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
                THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
                WHEN NOT is_old AND regexp_full_match(line || chr(9), '(("([^"]|"")*"|[^"\t][^\t]*|)\t)*')
                THEN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^"\t][^\t]*|)\t', 1)
           END AS raw_cells
    FROM bare
), split AS (
    SELECT * EXCLUDE (line, raw_cells),
           [CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN raw_cells] AS cells
    FROM raw
)
SELECT line.*, header.cells AS names, line.line_no <> 1 AND line.line_text <> '' AS is_data
FROM split AS line
LEFT JOIN (SELECT * FROM split WHERE line_no = 1) AS header USING (is_old, file_id)
