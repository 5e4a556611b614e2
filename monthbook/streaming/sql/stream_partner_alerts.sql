SELECT 'ecommerce' AS report, fiscal_period, subscriber_id FROM {{audit_ecommerce_partners}}
UNION
SELECT 'campaign_trend', fiscal_period, subscriber_id FROM {{audit_campaign_partners}}
