WITH patches AS (
    SELECT subscriber_id, proposed_partner FROM {{recover_partner_names}}
), carts AS (
    SELECT * REPLACE (coalesce(proposed_partner, partner) AS partner), partner AS former
    FROM ecomm_fact LEFT JOIN patches USING (subscriber_id)
), banners AS (
    SELECT * REPLACE (coalesce(proposed_partner, partner) AS partner), partner AS former
    FROM campaign_fact LEFT JOIN patches USING (subscriber_id)
), changes AS (
    SELECT report, fiscal_period, count(*) FILTER (partner IS DISTINCT FROM former AND NOT fixed) AS patched_rows
    FROM (
        SELECT 'ecommerce' AS report, report_month, partner, former,
               subscriber_id IN ('f00d0001', 'f00d0002', 'f00d0003') AS fixed
        FROM carts
        UNION ALL
        SELECT 'campaign_trend', report_month, partner, former, subscriber_id = 'f00d0004'
        FROM banners WHERE feed = 'trend'
    )
    JOIN {{calendar}} USING (report_month)
    GROUP BY ALL
)
SELECT report, fiscal_period, patched_rows,
       coalesce(b.row_count, 0) AS rows_before, coalesce(a.row_count, 0) AS rows_after,
       coalesce(b.traffic, 0)::BIGINT AS traffic_before, coalesce(a.traffic, 0)::BIGINT AS traffic_after,
       coalesce(b.revenue, 0) AS revenue_before, coalesce(a.revenue, 0) AS revenue_after,
       coalesce(a.findings, 0) AS still_flagged
FROM changes
LEFT JOIN {{subscriber_report_figures}} AS b USING (report, fiscal_period)
LEFT JOIN (
    WITH ecomm_fact AS (FROM carts), campaign_fact AS (FROM banners) FROM {{subscriber_report_figures}}
) AS a USING (report, fiscal_period)
