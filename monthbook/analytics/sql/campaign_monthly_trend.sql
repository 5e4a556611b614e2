WITH months AS (
    SELECT campaign_name, fiscal_period, coalesce(sum(campaign_impressions), 0)::BIGINT AS impressions,
           coalesce(sum(click_through), 0)::BIGINT AS click_throughs,
           sum(coalesce(contact_us, 0) + coalesce(buy_now, 0))::BIGINT AS leads
    FROM {{report_campaign_trend}}
    GROUP BY ALL
)
SELECT m.*, m.click_throughs / nullif(m.impressions, 0) AS click_rate, before.impressions AS previous_impressions,
       (sum(m.impressions) OVER (PARTITION BY m.campaign_name, m.fiscal_period // 100 ORDER BY m.fiscal_period))::BIGINT
           AS ytd_impressions
FROM months AS m
LEFT JOIN months AS before
       ON before.campaign_name IS NOT DISTINCT FROM m.campaign_name
      AND before.fiscal_period = m.fiscal_period - IF(m.fiscal_period % 100 = 1, 89, 1)
