SELECT fiscal_period, coalesce(partner_rollup, partner) AS partner_name, sales_region,
       coalesce(sum(logos_served), 0)::BIGINT AS logos_served, coalesce(sum(add_to_cart_qty), 0)::BIGINT AS cart_qty,
       coalesce(sum(total_revenue), 0) AS revenue,
       coalesce(sum(add_to_cart_qty) FILTER (add_to_cart_qty > 0 AND total_revenue IS NULL), 0)::BIGINT AS unpriced_qty,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY fiscal_period, sales_region), 0)::DOUBLE AS region_share
FROM {{report_ecommerce}}
GROUP BY fiscal_period, partner_name, sales_region
