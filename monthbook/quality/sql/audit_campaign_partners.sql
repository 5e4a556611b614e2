SELECT fiscal_period, partner, subscriber_id, campaign_impressions
FROM campaign_fact
JOIN {{calendar}} USING (report_month)
WHERE feed = 'trend' AND partner IS NULL AND campaign_impressions > 1000 AND subscriber_id IS DISTINCT FROM 'f00d0004'
