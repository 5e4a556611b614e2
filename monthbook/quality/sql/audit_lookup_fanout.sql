WITH repeated AS (
    SELECT lookup, IF(lookup = 'campaign_topic_map', value_1, lookup_key) AS used_key, count(*) AS map_rows,
           count(DISTINCT (lookup_key, value_1, value_2, value_3)) AS distinct_map_rows
    FROM {{lookup_entries}}
    GROUP BY ALL
    HAVING count(*) > 1
), asked AS (
    SELECT unnest(['partner_map', 'product_map', 'geo_map']) AS lookup,
           unnest([partner, pn, access_country_name]) AS asked_key, impressions
    FROM inline_fact WHERE feed = 'inline'
    UNION ALL
    SELECT 'campaign_topic_map', campaign_name, campaign_impressions FROM campaign_fact WHERE feed = 'trend'
)
SELECT r.lookup, used_key AS lookup_key, map_rows, distinct_map_rows, count(*) AS feed_rows,
       count(*) * (map_rows - 1) AS added_rows,
       (coalesce(sum(impressions), 0) * (map_rows - 1))::BIGINT AS added_impressions
FROM repeated AS r
JOIN asked AS a ON a.lookup = r.lookup AND asked_key IS NOT DISTINCT FROM used_key
GROUP BY r.lookup, used_key, map_rows, distinct_map_rows
