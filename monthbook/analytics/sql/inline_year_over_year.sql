WITH months AS (
    SELECT fiscal_period, sales_region, category, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(interacted), 0)::BIGINT AS interacted
    FROM {{report_inline_content}}
    GROUP BY ALL
)
SELECT m.*, m.interacted / nullif(m.impressions, 0) AS engagement_rate, before.impressions AS last_year_impressions,
       (m.impressions - before.impressions) / nullif(before.impressions, 0) AS growth
FROM months AS m
LEFT JOIN months AS before
       ON before.fiscal_period = m.fiscal_period - 100
      AND before.sales_region IS NOT DISTINCT FROM m.sales_region
      AND before.category IS NOT DISTINCT FROM m.category
