-- The label of each fiscal month.
SELECT month::INT AS fiscal_month,
       strftime(make_date(2000, (month + 5) % 12 + 1, 1), '%b') AS month_text,
       printf('%02d-%s', month, month_text) AS month_label
FROM range(1, 13) AS months(month)
