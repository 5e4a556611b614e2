-- For the run date 2024-08-05.
WITH reports AS (
    SELECT 'ecommerce' AS report, list(fiscal_period) AS periods FROM {{report_ecommerce}}
    UNION ALL SELECT 'ecommerce_from_files', list(fiscal_period) FROM {{report_ecommerce_from_files}}
    UNION ALL SELECT 'device_recommendations', list(fiscal_period) FROM {{report_device_recommendations}}
    UNION ALL SELECT 'console', list(fiscal_period) FROM {{report_console}}
    UNION ALL SELECT 'os_campaign', list(fiscal_period) FROM {{report_os_campaign}}
    UNION ALL SELECT 'campaign_assets', list(fiscal_period) FROM {{report_campaign_assets}}
    UNION ALL SELECT 'campaign_trend', list(fiscal_period) FROM {{report_campaign_trend}}
    UNION ALL SELECT 'gated_content', list(fiscal_period) FROM {{report_gated_content}}
    UNION ALL SELECT 'inline_content', list(fiscal_period) FROM {{report_inline_content}}
    UNION ALL SELECT 'ar_interactions', list(fiscal_period) FROM {{report_ar_interactions}}
    UNION ALL SELECT 'injection_inline', list(fiscal_period) FROM {{report_injection_inline}}
    UNION ALL SELECT 'url_registry', list(fiscal_period) FROM {{report_url_registry}}
    UNION ALL SELECT 'ar_urls', list(fiscal_period) FROM {{report_ar_urls}}
    UNION ALL SELECT 'publisher', list(fiscal_period) FROM {{report_publisher}}
    UNION ALL SELECT 'store_reviews', list(fiscal_period) FROM {{report_store_reviews}}
    UNION ALL SELECT 'shop_in_shop', list(fiscal_period) FROM {{report_shop_in_shop}}
    UNION ALL SELECT 'banner_injections', list(fiscal_period) FROM {{report_banner_injections}}
    UNION ALL SELECT 'feature_icons', list(fiscal_period) FROM {{report_feature_icons}}
)
SELECT report, 202501 AS fiscal_period,
       coalesce(len([1 FOR period IN periods IF period = 202501]), 0) AS month_rows,
       coalesce(len([1 FOR period IN periods IF period <= 202501]), 0) AS history_rows
FROM reports
