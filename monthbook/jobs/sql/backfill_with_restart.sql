WITH reports AS (
    SELECT 'ar_urls' AS report, fiscal_period, partner FROM {{report_ar_urls}}
    UNION ALL SELECT 'publisher', fiscal_period, partner FROM {{report_publisher}}
    UNION ALL SELECT 'store_reviews', fiscal_period, partner FROM {{report_store_reviews}}
    UNION ALL SELECT 'shop_in_shop', fiscal_period, partner FROM {{report_shop_in_shop}}
    UNION ALL SELECT 'banner_injections', fiscal_period, partner FROM {{report_banner_injections}}
    UNION ALL SELECT 'feature_icons', fiscal_period, partner FROM {{report_feature_icons}}
)
SELECT report, fiscal_period, count(*) AS row_count, count(DISTINCT partner) AS partners FROM reports GROUP BY ALL
