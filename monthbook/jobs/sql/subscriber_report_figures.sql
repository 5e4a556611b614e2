-- The rows, traffic, revenue and audit findings of the two reports that know subscribers, by month.
SELECT report, fiscal_period, count(*) FILTER (NOT flagged) AS row_count, sum(traffic) AS traffic,
       sum(revenue) AS revenue, count(*) FILTER (flagged) AS findings
FROM (
    SELECT 'ecommerce' AS report, fiscal_period, false AS flagged, logos_served AS traffic, total_revenue AS revenue
    FROM {{report_ecommerce}}
    UNION ALL SELECT 'campaign_trend', fiscal_period, false, campaign_impressions, 0 FROM {{report_campaign_trend}}
    UNION ALL SELECT 'ecommerce', fiscal_period, true, 0, 0 FROM {{audit_ecommerce_partners}}
    UNION ALL SELECT 'campaign_trend', fiscal_period, true, 0, 0 FROM {{audit_campaign_partners}}
)
GROUP BY ALL
