SELECT fiscal_period, file_id, line_no, TRY_CAST(whole['month'] AS INT) AS feed_month,
       TRY_CAST(whole['year'] AS INT) AS feed_year, txt['partner'] AS partner, txt['pn'] AS pn, txt['icon'] AS icon,
       whole['icon_hover'] AS icon_hover, whole['icon_click'] AS icon_click,
       coalesce(array_to_string([cell.key || '=' || cell.value FOR cell IN filled IF cell.key NOT IN
           ('month', 'year', 'partner', 'pn', 'icon', 'icon_hover', 'icon_click')
           AND (is_old OR cell.key <> 'mobile')], '|'), '') AS extra
FROM {{delivered_records}}
WHERE is_current AND IF(is_old, file_name = 'feature_icons_raw.csv',
                        file_name = 'feature_icons.tsv' AND list_contains(names, 'mobile'))
