SELECT fiscal_period, file_id, line_no, TRY_CAST(whole['month'] AS INT) AS feed_month,
       TRY_CAST(IF(is_old, whole['year'], fiscal_period // 100) AS INT) AS fiscal_year, txt['partner'] AS partner,
       txt['pn'] AS pn, txt['requested_language'] AS requested_language,
       IF(NOT is_old AND list_contains(names, 'inline_content_impressions'),
          whole['inline_content_impressions'], whole['review_impressions']) AS review_impressions,
       whole['review_clicks'] AS review_clicks,
       coalesce(array_to_string([cell.key || '=' || cell.value FOR cell IN filled IF cell.key NOT IN
           ('month', 'year', 'partner', 'pn', 'requested_language', 'review_impressions', 'review_clicks')
           AND (is_old OR cell.key <> 'inline_content_impressions')], '|'), '') AS extra
FROM {{delivered_records}}
WHERE is_current AND file_name = IF(is_old, 'store_reviews_raw.csv', 'store_reviews.tsv')
