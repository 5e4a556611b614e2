WITH records AS (
    SELECT fiscal_period, list_value(UNPACK(coalesce(COLUMNS(* EXCLUDE (fiscal_period))::VARCHAR, ''))) AS cells
    FROM {{report_device_recommendations}}
)
SELECT fiscal_period % 100 || '-' || fiscal_period // 100 AS folder,
       array_to_string([IF(regexp_matches(cell, '[\t"\r\n]'), '"' || replace(cell, '"', '""') || '"', cell)
                        FOR cell IN cells], chr(9)) AS record_text
FROM records
