WITH records AS (
    SELECT list_value(UNPACK(coalesce(COLUMNS(* EXCLUDE (fiscal_period))::VARCHAR, ''))) AS cells
    FROM {{report_campaign_trend}}
)
SELECT array_to_string([IF(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', cell)
                        FOR cell IN cells], ',') AS record_text
FROM records
