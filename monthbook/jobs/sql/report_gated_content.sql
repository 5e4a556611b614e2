SELECT fiscal_period, month_label[1:2] AS month_num, fiscal_year, month_text,
       regexp_replace(topic_id, '^node:ms:', '') AS topic_id, topic_name, country AS access_country_name,
       language_name AS requested_language, partner, download
FROM campaign_fact
JOIN {{calendar}} USING (report_month)
WHERE feed = 'gated'
