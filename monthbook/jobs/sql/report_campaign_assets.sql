SELECT fiscal_period, month_label, fiscal_year, monthname(report_month) AS display_month, event_count, topic_source,
       '' AS countryname, '' AS countrystage, '' AS sales_region, parent_topic_name AS partnertype, c.asset_type,
       f.asset, parent_topic_name AS partner_type, t.campaign_topic, topic_name, t.campaign_name, level2_name,
       c.asset_code, download_type || f.asset AS asset_key
FROM campaign_fact AS f
JOIN {{calendar}} USING (report_month)
LEFT JOIN campaign_topic_map AS t ON t.asset IS NOT DISTINCT FROM f.asset
LEFT JOIN (FROM code_maps WHERE map_name = 'asset') AS c ON c.map_key IS NOT DISTINCT FROM download_type || f.asset
WHERE feed = 'asset' AND partner IS DISTINCT FROM 'Dev Sandbox // DEV'
