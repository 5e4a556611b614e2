WITH numbers AS (
    SELECT *, ltrim(translate(trim(pn, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0') AS form
    FROM (
        SELECT pn, count(*) AS feed_rows, coalesce(sum(impressions), 0)::BIGINT AS traffic, bool_or(mapped) AS mapped
        FROM (SELECT pn, impressions, false AS mapped FROM inline_fact
              UNION ALL SELECT pn, impression, false FROM logo_fact
              UNION ALL SELECT pn, 0, true FROM product_map)
        GROUP BY pn
    )
)
SELECT seen.pn, seen.feed_rows, seen.traffic, min(known.pn) AS suggestion, count(*) AS candidates
FROM numbers AS seen JOIN numbers AS known USING (form)
WHERE known.mapped AND NOT seen.mapped AND form <> ''
GROUP BY ALL
