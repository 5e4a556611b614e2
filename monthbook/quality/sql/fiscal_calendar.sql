WITH days AS (
    SELECT landed_at::DATE AS run_date, count(*) AS landed_rows,
           count(*) FILTER (date_diff('month', report_month, landed_at::DATE) <> 1) AS misdated_rows
    FROM inline_fact
    GROUP BY 1
), months AS (
    SELECT *, (date_trunc('month', run_date) - INTERVAL 1 MONTH)::DATE AS reported_month,
           (year(reported_month) + (month(reported_month) >= 7)::INT)::INT AS fiscal_year,
           ((month(reported_month) + 5) % 12 + 1)::INT AS fiscal_month
    FROM days
)
SELECT run_date, reported_month, fiscal_year * 100 + fiscal_month AS fiscal_period, fiscal_year, fiscal_month,
       fiscal_month || '-' || fiscal_year AS folder,
       printf('%02d-%s', fiscal_month, strftime(reported_month, '%b')) AS month_label,
       monthname(reported_month) AS month_name, year(reported_month)::INT AS calendar_year,
       month(reported_month)::INT AS calendar_month, 'Q' || quarter(reported_month) AS calendar_quarter,
       landed_rows, misdated_rows
FROM months
