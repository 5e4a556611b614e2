WITH months AS (
    SELECT fiscal_period, max(delivery) AS delivery
    FROM {{landed_lines}}
    WHERE file_name = 'publisher.tsv' AND fiscal_period IS NOT NULL
    GROUP BY ALL
)
SELECT fiscal_period, months.delivery, count(*) FILTER (is_current) AS row_count,
       coalesce(sum(whole['impressions']) FILTER (is_current), 0)::BIGINT AS impressions,
       count(*) FILTER (NOT is_current) AS replaced_rows
FROM months
LEFT JOIN (FROM {{delivered_records}} WHERE file_name = 'publisher.tsv') USING (fiscal_period)
GROUP BY ALL
