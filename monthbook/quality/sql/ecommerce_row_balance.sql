WITH delivered AS (
    SELECT fiscal_period, count(*) AS feed_rows,
           count(*) FILTER (subscriber_id IN ('f00d0001', 'f00d0002', 'f00d0003')) AS patched,
           count(*) FILTER (fate = 'no_partner') AS no_partner, count(*) FILTER (fate = 'internal') AS internal,
           count(*) FILTER (fate = 'sandbox') AS sandbox, count(*) FILTER (fate = 'no_program') AS no_program,
           count(*) FILTER (fate = 'flagged_program') AS flagged_program, count(*) FILTER (fate = 'kept') AS kept
    FROM {{patched_ecommerce}}
    WHERE origin = 'table'
    GROUP BY ALL
)
SELECT delivered.*, coalesce(reported, 0) - kept AS added_by_lookups, coalesce(reported, 0) AS report_rows
FROM delivered
LEFT JOIN (SELECT fiscal_period, count(*) AS reported FROM {{report_ecommerce}} GROUP BY ALL) USING (fiscal_period)
