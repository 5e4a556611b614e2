SELECT * EXCLUDE (origin) FROM {{priced_ecommerce}} WHERE origin = 'files'
UNION ALL
SELECT * EXCLUDE (file_id, line_no) REPLACE (0 AS fiscal_period) FROM {{import_master_history}}
