SELECT l.file_id, l.line_no, l.fiscal_period, l.file_name,
       CASE WHEN l.names IS NULL THEN 'no_header'
            WHEN l.cells IS NULL THEN 'bad_quote'
            WHEN len(l.cells) > len(l.names) THEN 'too_many_cells'
            WHEN len([1 FOR cell IN r.filled IF r.whole[cell.key] IS NULL AND cell.key IN
                      ('Logos_served', 'Add_to_cart_qty', 'impressions', 'inline_content_impressions',
                       'review_impressions', 'visits', 'Inj', 'icon_click', 'EventCount')]) > 0 THEN 'bad_number'
       END AS reason,
       l.line_text
FROM {{split_lines}} AS l
LEFT JOIN {{new_records}} AS r USING (file_id, line_no)
WHERE NOT l.is_old AND l.is_current AND l.is_data AND reason IS NOT NULL
