WITH models AS (
    SELECT fiscal_year, sales_region, product, coalesce(sum(interactions), 0)::BIGINT AS total,
           total / nullif(sum(total) OVER (PARTITION BY fiscal_year, sales_region), 0) AS region_share
    FROM {{report_ar_interactions}}
    GROUP BY fiscal_year, sales_region, product
)
SELECT fiscal_year, sales_region,
       (row_number() OVER (PARTITION BY fiscal_year, sales_region ORDER BY total DESC, product))::INT AS place,
       product, total AS interactions, region_share
FROM models
WHERE product <> 'Unmapped'
QUALIFY place <= 10
