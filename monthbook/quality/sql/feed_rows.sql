-- The rows of all feeds, with their period and the name of the extract that they come from.
SELECT *, feed || '.tsv' AS extract
FROM (
    SELECT 'ecomm' AS feed, * FROM ecomm_fact
    UNION ALL BY NAME SELECT 'injection_url' AS feed, * FROM injection_url
    UNION ALL BY NAME FROM inline_fact WHERE feed IN ('inline', 'injected', 'ar', 'review')
    UNION ALL BY NAME FROM logo_fact WHERE feed IN ('device', 'console', 'os')
    UNION ALL BY NAME FROM campaign_fact WHERE feed IN ('trend', 'asset', 'gated')
)
JOIN (SELECT report_month, fiscal_period FROM {{calendar}}) USING (report_month)
UNION ALL BY NAME
SELECT * EXCLUDE (sponsor) FROM (
    SELECT 'ar_url.tsv' AS extract, * FROM {{report_ar_urls}}
    UNION ALL BY NAME SELECT 'publisher.tsv' AS extract, * FROM {{report_publisher}}
    UNION ALL BY NAME SELECT 'store_reviews.tsv' AS extract, * FROM {{report_store_reviews}}
    UNION ALL BY NAME SELECT 'shop_in_shop.tsv' AS extract, * FROM {{report_shop_in_shop}}
    UNION ALL BY NAME SELECT 'feature_icons.tsv' AS extract, * FROM {{report_feature_icons}}
    UNION ALL BY NAME SELECT 'product_finder.tsv' AS extract, * FROM {{report_product_finder}}
    UNION ALL BY NAME SELECT 'banner_' || sponsor || '.tsv' AS extract, * FROM {{report_banner_injections}}
)
WHERE fiscal_period > 0
