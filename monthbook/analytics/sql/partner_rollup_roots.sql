WITH RECURSIVE parents AS (
    SELECT partner, min(partner_rollup) AS parent FROM partner_map WHERE partner <> partner_rollup GROUP BY ALL
), walks(partner, impressions, path) AS (
    SELECT partner, coalesce(sum(impressions), 0)::BIGINT, [partner]
    FROM inline_fact WHERE partner IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT w.partner, impressions, list_append(path, parent)
    FROM walks AS w JOIN parents AS p ON p.partner = path[-1]
    WHERE NOT list_contains(path, parent)
), longest AS (
    SELECT * FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY partner)
)
SELECT w.partner, IF(parent IS NULL, path[-1], list_min(path[list_position(path, parent):])) AS root_partner,
       (list_position(path, root_partner) - 1)::INT AS hops, parent IS NOT NULL AS circular, impressions,
       (sum(impressions) OVER (PARTITION BY root_partner))::BIGINT AS root_impressions
FROM longest AS w
LEFT JOIN parents AS p ON p.partner = path[-1]
