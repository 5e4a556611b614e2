SELECT fiscal_period, fiscal_year, month_label[3:8] AS month_label, month_text, campaign_topic, '' AS mna_hierarchy,
       campaign_name, partner, '' AS country_stage, sales_region, country_name, '' AS partner_status,
       '' AS registered_date, partner_type, language_name, '' AS week_num, campaign_impressions,
       fiscal_period % 100 AS fiscal_month, '' AS week_number, '' AS week_end_date, click_through, contact_us, buy_now,
       '' AS total_downloads, click_within
FROM {{report_campaign_trend}}
UNION ALL
SELECT 0, TRY_CAST(whole['FiscalYear'] AS INT), txt['Month of FiscalYear'], txt['Month'], txt['Campaign Topic'],
       txt['MNA Hierarchy'], txt['Campaign Name'], txt['Partner Name'], txt['Country Stage'], txt['Region'],
       CASE WHEN txt['Country Name'] = 'Russia' THEN 'Russian Federation'
            WHEN txt['Country Name'] IN ('Korea, South', 'South Korea') THEN 'Korea South'
            ELSE txt['Country Name'] END,
       txt['Status'], txt['Registered Date'], txt['Partner Type'], txt['Locale Name'], txt['WeekNum'],
       whole['Impressions'], TRY_CAST(whole['MonthNum'] AS INT), txt['Week Number'], txt['Week End Date'],
       whole['Click Throughs'], whole['Contact Us'], whole['Buy Now'], txt['Total Downloads'],
       whole['Microsite Click-withins']
FROM {{old_records}}
WHERE file_name = 'trend_bi.csv'
