SELECT fiscal_period, feed, partner, count(*) AS row_count, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(interactions), 0)::BIGINT AS interactions,
       count(*) FILTER (date_diff('month', report_month, landed_at::DATE) > 1) AS late_rows,
       max(landed_at) AS last_landed_at
FROM inline_fact
JOIN {{calendar}} USING (report_month)
GROUP BY ALL
