SELECT fiscal_period, month_label, fiscal_year, fiscal_period % 100 AS fiscal_month, display_month, event_count,
       topic_source, countryname, countrystage, sales_region, partnertype, asset_type, asset,
       'Quorvex' AS campaign_sponsor, partner_type, campaign_topic, topic_name, campaign_name, level2_name, asset_code
FROM {{report_campaign_assets}}
UNION ALL
SELECT 0, txt['month'], TRY_CAST(whole['year'] AS INT), TRY_CAST(whole['Month_Num'] AS INT), txt['DisplayMonth'],
       whole['eventcount'], txt['Partner Name'], txt['countryname'], txt['countrystage'], txt['region'],
       txt['partnertype'], txt['Asset Type'], txt['Asset Name'], txt['Campaign Sponsor'], txt['Partner Type'],
       txt['Asset Topic'], txt['Asset Sub'], txt['Asset Sub-Topic'], txt['2nd Level Sub-Topic'], txt['Asset Code']
FROM {{old_records}}
WHERE file_name = 'asset_bi.csv'
