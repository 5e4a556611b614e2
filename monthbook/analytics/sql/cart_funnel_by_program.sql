WITH reports AS (
    SELECT 'ecommerce' AS report, fiscal_period, program, logos_served AS logos, view_details, add_to_cart
    FROM {{report_ecommerce}}
    UNION ALL
    SELECT 'device_recommendations', fiscal_period, program, impression, view_details, add_to_cart
    FROM {{report_device_recommendations}}
    UNION ALL
    SELECT 'console', fiscal_period, program, impression, view_details, add_to_cart FROM {{report_console}}
)
SELECT report, (fiscal_period // 100)::INT AS fiscal_year, program, coalesce(sum(logos), 0)::BIGINT AS shown,
       coalesce(sum(view_details), 0)::BIGINT AS details, coalesce(sum(add_to_cart), 0)::BIGINT AS carts,
       details / nullif(shown, 0) AS detail_rate, carts / nullif(details, 0) AS cart_rate
FROM reports
GROUP BY report, fiscal_year, program
