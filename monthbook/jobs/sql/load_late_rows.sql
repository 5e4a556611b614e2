SELECT fiscal_period, count(*) FILTER (NOT is_late) AS rows_before,
       coalesce(sum(impressions) FILTER (NOT is_late), 0)::BIGINT AS impressions_before, count(*) AS rows_after,
       coalesce(sum(impressions), 0)::BIGINT AS impressions_after, bool_or(is_late) AS reloaded
FROM {{enriched_inline_content}}
GROUP BY ALL
