WITH commerce AS (
    SELECT fiscal_period, partner, coalesce(sum(total_revenue), 0) AS revenue FROM {{report_ecommerce}} GROUP BY ALL
), campaigns AS (
    SELECT fiscal_period, partner, coalesce(sum(click_through), 0)::BIGINT AS click_throughs
    FROM {{report_campaign_trend}} GROUP BY ALL
), content AS (
    SELECT fiscal_period, partner, coalesce(sum(impressions), 0)::BIGINT AS inline_impressions
    FROM {{report_inline_content}} WHERE partner IS NOT NULL GROUP BY ALL
), os AS (
    SELECT fiscal_period, partner, coalesce(sum(click), 0)::BIGINT AS os_clicks FROM {{report_os_campaign}} GROUP BY ALL
)
SELECT *, list_count([revenue, click_throughs, inline_impressions, os_clicks])::INT AS reports
FROM commerce
FULL JOIN campaigns USING (fiscal_period, partner)
FULL JOIN content USING (fiscal_period, partner)
FULL JOIN os USING (fiscal_period, partner)
