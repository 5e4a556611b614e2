WITH counted AS (
    SELECT extract, fiscal_period, count(*) AS row_count, count(COLUMNS(* EXCLUDE (extract, fiscal_period)))
    FROM {{feed_rows}}
    GROUP BY extract, fiscal_period
)
SELECT extract, fiscal_period, column_name, row_count - filled AS null_rows, row_count,
       null_rows / row_count AS null_share,
       sum(null_rows) OVER baseline / sum(row_count) OVER baseline AS usual_share,
       coalesce(null_share - usual_share > 0.2, false) AS stands_out
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (extract, fiscal_period, row_count)) INTO NAME column_name VALUE filled)
JOIN {{needed_columns}} USING (extract, column_name)
WINDOW baseline AS (PARTITION BY extract, column_name ORDER BY fiscal_period // 100 * 12 + fiscal_period % 100
                    RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING)
