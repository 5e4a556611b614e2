WITH counted AS (
    SELECT extract, fiscal_period, count(*) AS found FROM {{feed_rows}} GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(fiscal_period), max(fiscal_period)))::INT AS fiscal_period FROM counted
), grid AS (
    SELECT unnest((SELECT list(DISTINCT extract) FROM {{needed_columns}})) AS extract, fiscal_period
    FROM months
    WHERE fiscal_period % 100 BETWEEN 1 AND 12
), expected AS (
    FROM grid WHERE fiscal_period >= (SELECT coalesce(min(fiscal_period), 0) FROM counted WHERE extract = grid.extract)
)
SELECT extract, fiscal_period, coalesce(found, 0) AS row_count, median(found) OVER baseline AS usual_rows,
       CASE WHEN found IS NULL THEN 'missing' WHEN usual_rows IS NULL THEN 'no_baseline'
            WHEN found < usual_rows * 0.5 THEN 'low' WHEN found > usual_rows * 1.5 THEN 'high'
            ELSE 'usual' END AS verdict
FROM expected LEFT JOIN counted USING (extract, fiscal_period)
WINDOW baseline AS (PARTITION BY extract ORDER BY fiscal_period // 100 * 12 + fiscal_period % 100
                    RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING)
