WITH report AS (
    SELECT (fiscal_period // 100)::INT AS fiscal_year, ((fiscal_period % 100 + 2) // 3)::INT AS fiscal_quarter,
           sales_region, partner_type, partner, total_revenue
    FROM {{report_ecommerce}}
)
SELECT (4 - grouping(fiscal_year) - grouping(fiscal_quarter) - grouping(sales_region) - grouping(partner_type))::INT
           AS depth,
       fiscal_year, fiscal_quarter, sales_region, partner_type, count(*) AS row_count,
       coalesce(sum(total_revenue), 0) AS revenue, count(DISTINCT partner) AS partners
FROM report
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, sales_region, partner_type)
HAVING count(*) > 0
