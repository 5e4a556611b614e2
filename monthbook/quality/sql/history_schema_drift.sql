WITH feeds AS (
    SELECT unnest(['publisher', 'store_reviews', 'shop_in_shop', 'banner_a', 'banner_b', 'banner_c', 'feature_icons'])
           AS feed
), names AS (
    SELECT feed, fiscal_period, file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM {{split_lines}}
    JOIN feeds ON file_name = feed || IF(is_old, '_raw.csv', '.tsv')
    WHERE is_current AND line_no = 1
), merged AS (
    SELECT feed, column_name, min([fiscal_period, file_id, place]) AS first_seen, min(fiscal_period) AS first_period,
           max(fiscal_period) AS last_period, count(DISTINCT fiscal_period) AS periods,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM names
    WHERE column_name <> ''
    GROUP BY feed, column_name
)
SELECT feed, column_name, (row_number() OVER (PARTITION BY feed ORDER BY first_seen))::INT AS layout_position,
       first_period, last_period,
       (SELECT count(DISTINCT fiscal_period) FROM names WHERE names.feed = merged.feed) - periods AS periods_missing,
       count(*) OVER (PARTITION BY feed, folded) > 1 AS case_clash
FROM merged
