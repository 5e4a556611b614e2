-- The period fields of every report month in the feeds.
WITH days AS (
    SELECT report_month FROM inline_fact
    UNION SELECT report_month FROM ecomm_fact
    UNION SELECT report_month FROM logo_fact
    UNION SELECT report_month FROM campaign_fact
    UNION SELECT report_month FROM injection_url
)
SELECT report_month,
       (year(report_month) + (month(report_month) >= 7)::INT)::INT AS fiscal_year,
       ((month(report_month) + 5) % 12 + 1)::INT AS fiscal_month,
       fiscal_year * 100 + fiscal_month AS fiscal_period,
       strftime(report_month, '%b') AS month_text,
       printf('%02d-%s', fiscal_month, month_text) AS month_label
FROM days
