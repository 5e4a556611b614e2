WITH pairs AS (
    SELECT 'calander_year' AS column_name, fiscal_period, calander_year::VARCHAR AS correct_value,
           (calander_year - (month_num <= '05')::INT)::VARCHAR AS legacy_value
    FROM {{report_ecommerce_bi}}
    WHERE fiscal_period <> 0
    UNION ALL
    SELECT 'display_month', fiscal_period, display_month, nullif(display_month, 'December')
    FROM {{report_campaign_assets}}
    UNION ALL
    SELECT 'calendar_month', fiscal_period, calendar_month::VARCHAR, nullif(calendar_month, 12)::VARCHAR
    FROM {{report_inline_content}}
    UNION ALL
    SELECT 'calendar_quarter', fiscal_period, calendar_quarter,
           CASE WHEN calendar_quarter = 'Q1' THEN 'Q1' WHEN fiscal_period % 100 <> 6 THEN 'Q2' END
    FROM {{report_quarterly_review}}
    UNION ALL
    SELECT 'topic_id', fiscal_period, regexp_replace(topic_id, '^node:ms:', ''),
           regexp_replace(topic_id, '^[nodems:]*', '')
    FROM campaign_fact JOIN {{calendar}} USING (report_month)
    WHERE feed = 'gated'
)
SELECT *, count(*) AS row_count FROM pairs WHERE correct_value IS DISTINCT FROM legacy_value GROUP BY ALL
