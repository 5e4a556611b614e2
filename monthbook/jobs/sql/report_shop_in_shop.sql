SELECT fiscal_period, file_id, line_no, TRY_CAST(whole['month'] AS INT) AS feed_month,
       TRY_CAST(whole['year'] AS INT) AS feed_year, txt['partner'] AS partner, txt['page'] AS page,
       whole['visits'] AS visits,
       coalesce(array_to_string([cell.key || '=' || cell.value FOR cell IN filled IF cell.key NOT IN
           ('month', 'year', 'partner', 'page', 'visits')], '|'), '') AS extra
FROM {{delivered_records}}
WHERE is_current AND file_name = IF(is_old, 'shop_in_shop_raw.csv', 'shop_in_shop.tsv')
