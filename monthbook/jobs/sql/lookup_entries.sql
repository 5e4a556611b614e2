-- The rows of the four hand-kept lookups in one layout.
SELECT 'partner_map' AS lookup, partner AS lookup_key, partner_rollup AS value_1, partner_type AS value_2,
       account_type AS value_3
FROM partner_map
UNION ALL SELECT 'product_map', pn, product, model, NULL FROM product_map
UNION ALL SELECT 'geo_map', country_name, sales_region, NULL, NULL FROM geo_map
UNION ALL SELECT 'campaign_topic_map', asset, campaign_name, campaign_topic, true_name FROM campaign_topic_map
