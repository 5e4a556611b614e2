WITH downloads AS (
    SELECT 'asset' AS channel, fiscal_year, campaign_topic AS topic, fiscal_period % 100 AS month,
           coalesce(event_count, 0) AS n
    FROM {{report_campaign_assets}}
    UNION ALL
    SELECT 'gated', fiscal_year, topic_name, fiscal_period % 100, coalesce(download, 0) FROM {{report_gated_content}}
)
SELECT channel, fiscal_year, topic,
       sum(IF(month = 1, n, 0))::BIGINT AS m01_jul, sum(IF(month = 2, n, 0))::BIGINT AS m02_aug,
       sum(IF(month = 3, n, 0))::BIGINT AS m03_sep, sum(IF(month = 4, n, 0))::BIGINT AS m04_oct,
       sum(IF(month = 5, n, 0))::BIGINT AS m05_nov, sum(IF(month = 6, n, 0))::BIGINT AS m06_dec,
       sum(IF(month = 7, n, 0))::BIGINT AS m07_jan, sum(IF(month = 8, n, 0))::BIGINT AS m08_feb,
       sum(IF(month = 9, n, 0))::BIGINT AS m09_mar, sum(IF(month = 10, n, 0))::BIGINT AS m10_apr,
       sum(IF(month = 11, n, 0))::BIGINT AS m11_may, sum(IF(month = 12, n, 0))::BIGINT AS m12_jun,
       sum(n)::BIGINT AS year_total
FROM downloads
GROUP BY ALL
