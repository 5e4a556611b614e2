WITH patched AS (
    SELECT * REPLACE (
        IF(subscriber_id = 'f00d0004', 'Patch Four', partner) AS partner,
        IF(subscriber_id = 'f00d0004', 'Taiwan', registered_country) AS registered_country,
        IF(subscriber_id = 'f00d0004', 'https://patchfour.example/', registered_url) AS registered_url)
    FROM campaign_fact
    WHERE feed = 'trend'
), located AS (
    SELECT *, IF(country = 'USA', 'United States', coalesce(registered_country, country)) AS spelling,
           CASE WHEN spelling = 'Russia' THEN 'Russian Federation'
                WHEN spelling IN ('Korea, South', 'South Korea') THEN 'Korea South'
                ELSE spelling END AS country_name
    FROM patched
    WHERE partner IS NOT NULL
)
SELECT fiscal_period, fiscal_year, '="' || month_label || '"' AS month_label, month_text, t.campaign_topic,
       IF(t.true_name <> 'xxx', t.true_name, f.campaign_name) AS campaign_name, banner_size, f.partner, g.sales_region,
       f.country_name, language_name, registered_url, campaign_impressions, click_through, contact_us, buy_now,
       0::BIGINT AS contact_us_submit, click_within, '' AS campaign_code,
       coalesce(p.partner_type, 'Unmapped') AS partner_type, '' AS change_if_1, '' AS partner_rollup
FROM located AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN campaign_topic_map AS t ON t.campaign_name IS NOT DISTINCT FROM f.campaign_name
LEFT JOIN geo_map AS g ON g.country_name IS NOT DISTINCT FROM f.country_name
LEFT JOIN partner_map AS p ON p.partner = f.partner
