WITH lines AS (
    SELECT *, delivery = max(delivery) OVER (PARTITION BY folder, file_name) AS is_latest,
           line_no <> 1 AND line_text <> '' AS is_data
    FROM {{landed_lines}}
)
SELECT folder, file_name, fiscal_period,
       CASE WHEN fiscal_period IS NULL THEN 'bad_folder'
            WHEN file_name IN {{routed_files}} THEN 'routed'
            WHEN file_name = 'product_finder.tsv' THEN 'dormant'
            WHEN file_name = 'campaign_partner.tsv' THEN 'no_job'
            ELSE 'unknown' END AS route,
       max(delivery) AS delivery, count(DISTINCT file_id) FILTER (is_latest) AS pieces,
       count(*) FILTER (is_data AND is_latest) AS data_lines,
       count(*) FILTER (is_data AND NOT is_latest) AS replaced_lines, max(landed_at) FILTER (is_latest) AS landed_at
FROM lines
GROUP BY folder, file_name, fiscal_period
