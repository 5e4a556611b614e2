-- All values of each group whose quantiles are estimated.
SELECT report, fiscal_year, partner IS NOT NULL AS is_named, list(traffic ORDER BY traffic) AS traffic
FROM (
    SELECT 'ecommerce' AS report, report_month, partner, logos_served AS traffic FROM ecomm_fact
    UNION ALL
    SELECT 'campaign_trend', report_month, partner, campaign_impressions FROM campaign_fact WHERE feed = 'trend'
    UNION ALL
    SELECT 'os_campaign', report_month, partner, impression FROM logo_fact WHERE feed = 'os'
)
JOIN {{calendar}} USING (report_month)
WHERE traffic IS NOT NULL
GROUP BY ALL
