WITH live AS (
    SELECT partner, fiscal_period, fiscal_year * 12 + fiscal_month AS month, sum(impressions) AS impressions
    FROM inline_fact JOIN {{calendar}} USING (report_month)
    WHERE partner IS NOT NULL AND impressions > 0
    GROUP BY ALL
), starts AS (
    SELECT *, month - 1 IS DISTINCT FROM lag(month) OVER (PARTITION BY partner ORDER BY month) AS starts_run FROM live
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY partner ORDER BY month) AS run FROM starts
)
SELECT partner, min(fiscal_period) AS first_period, max(fiscal_period) AS last_period, count(*)::INT AS live_months,
       sum(impressions)::BIGINT AS impressions,
       CASE WHEN last_period = (SELECT max(fiscal_period) FROM inline_fact JOIN {{calendar}} USING (report_month))
            THEN 'live'
            WHEN run < max(run) OVER (PARTITION BY partner) THEN 'resumed'
            ELSE 'stopped' END AS outcome
FROM runs
GROUP BY partner, run
