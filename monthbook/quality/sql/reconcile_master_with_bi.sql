WITH records AS (
    SELECT file_name = 'ecomm_raw.csv' AS in_master, txt['Fiscal Year'] AS fiscal_year,
           IF(in_master, nullif(regexp_replace(txt['Month'], '[^A-Za-z]', '', 'g'), ''),
              txt['Month_text']) AS month_text,
           whole['Logos Served'] AS logos, TRY_CAST(fraction['Total Revenue'] AS DECIMAL(38, 2)) AS revenue
    FROM {{old_records}}
    WHERE file_name IN ('ecomm_raw.csv', 'ecomm_bi.csv')
)
SELECT fiscal_year, month_text, count(*) FILTER (in_master) AS master_rows, count(*) FILTER (NOT in_master) AS bi_rows,
       coalesce(sum(logos) FILTER (in_master), 0)::BIGINT AS master_logos,
       coalesce(sum(logos) FILTER (NOT in_master), 0)::BIGINT AS bi_logos,
       coalesce(sum(revenue) FILTER (in_master), 0) AS master_revenue,
       coalesce(sum(revenue) FILTER (NOT in_master), 0) AS bi_revenue,
       CASE WHEN bi_rows = 0 THEN 'master_only'
            WHEN master_rows = 0 THEN 'bi_only'
            WHEN (master_rows, master_logos, master_revenue) = (bi_rows, bi_logos, bi_revenue) THEN 'equal'
            ELSE 'differs' END AS verdict
FROM records
GROUP BY fiscal_year, month_text
