-- The true numbers behind the estimates of reach.
SELECT feed, grain, CASE grain WHEN 'month' THEN fiscal_period WHEN 'year' THEN fiscal_year ELSE 0 END AS span,
       count(*) AS row_count, count(DISTINCT partner) AS partners, count(DISTINCT pn) AS products,
       count(DISTINCT (partner, pn)) FILTER (partner IS NOT NULL AND pn IS NOT NULL) AS placements
FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM inline_fact JOIN {{calendar}} USING (report_month))
GROUP BY ALL
