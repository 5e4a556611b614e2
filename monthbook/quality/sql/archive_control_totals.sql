WITH reports AS (
    SELECT 'ecommerce' AS report, fiscal_period, logos_served AS traffic FROM {{report_ecommerce}}
    UNION ALL SELECT 'campaign_trend', fiscal_period, campaign_impressions FROM {{report_campaign_trend}}
    UNION ALL SELECT 'inline_content', fiscal_period, impressions FROM {{report_inline_content}}
    UNION ALL SELECT 'os_campaign', fiscal_period, impression FROM {{report_os_campaign}}
), archives AS (
    SELECT unnest(['ecommerce', 'campaign_trend', 'inline_content', 'os_campaign']) AS report, fiscal_period
    FROM (SELECT DISTINCT fiscal_period FROM reports)
)
SELECT a.report, a.fiscal_period, count(*) FILTER (r.fiscal_period = a.fiscal_period) AS month_rows,
       coalesce(sum(traffic) FILTER (r.fiscal_period = a.fiscal_period), 0)::BIGINT AS month_traffic,
       count(r.report) AS archive_rows, coalesce(sum(traffic), 0)::BIGINT AS archive_traffic
FROM archives AS a
LEFT JOIN reports AS r ON r.report = a.report AND r.fiscal_period <= a.fiscal_period
GROUP BY a.report, a.fiscal_period
