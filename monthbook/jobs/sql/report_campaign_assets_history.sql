WITH history AS (
    SELECT * FROM {{report_campaign_assets}}
    UNION ALL
    SELECT 0, regexp_replace(txt['Month'], '[="]', '', 'g'), TRY_CAST(whole['Fiscal Year'] AS INT), txt['DisplayMonth'],
           whole['eventcount'], txt['Partner Name'], txt['countryname'], txt['countrystage'], txt['region'],
           txt['partnertype'], txt['Asset Type'], txt['Asset Name'], txt['Partner Type'], txt['Asset Topic'],
           txt['Asset Sub'], txt['Asset Sub-Topic'], txt['2nd Level Sub-Topic'], txt['Asset Code'], txt['d']
    FROM {{old_records}}
    WHERE file_name = 'asset_raw.csv'
)
SELECT * REPLACE ('="' || IF(length(month_label) < 6, '0', '') || month_label || '"' AS month_label) FROM history
