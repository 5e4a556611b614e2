WITH first_deliveries AS (
    FROM drop_lines QUALIFY delivery = min(delivery) OVER (PARTITION BY folder, file_name)
)
SELECT '12-2024' AS archive_folder, *
FROM (WITH drop_lines AS (FROM first_deliveries) FROM {{report_publisher}})
WHERE fiscal_period <= 202412
UNION ALL
SELECT '1-2025', * FROM {{report_publisher}} WHERE fiscal_period <= 202501
