SELECT fiscal_period, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows, min(copies) AS least_copies,
       min(copies) > 1 AS double_loaded
FROM (SELECT * EXCLUDE (file_id, line_no), count(*) AS copies FROM {{import_master_history}} GROUP BY ALL)
GROUP BY fiscal_period
