WITH expected AS (
    SELECT name || suffix AS file_name, true AS claimed
    FROM unnest(['ecomm', 'asset', 'trend', 'gated', 'inline', 'ar', 'ar_url', 'banner_a', 'banner_b', 'banner_c'])
         AS reports(name), unnest(['_raw.csv', '_bi.csv']) AS kinds(suffix)
    UNION ALL
    SELECT unnest(['device', 'console', 'os', 'injected', 'injection_url', 'publisher', 'store_reviews',
                   'shop_in_shop', 'feature_icons']) || '_raw.csv', true
), counted AS (
    SELECT file_name, any_value(claimed) AS claimed, count(DISTINCT file_id) AS pieces,
           count(DISTINCT file_id) FILTER (names IS NULL) AS bad_pieces,
           count(*) FILTER (is_data AND len(cells) <= len(names)) AS record_count,
           count(*) FILTER (is_data) - record_count AS broken_lines
    FROM (FROM {{split_lines}} WHERE is_old) FULL JOIN expected USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN claimed IS NULL THEN 'unclaimed' WHEN pieces = 0 THEN 'absent' WHEN bad_pieces > 0 THEN 'unreadable'
            WHEN record_count = 0 THEN 'empty' ELSE 'present' END AS file_status,
       pieces, bad_pieces, record_count, broken_lines
FROM counted
