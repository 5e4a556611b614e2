WITH corrected AS (
    SELECT fiscal_period, file_name, list(DISTINCT delivery ORDER BY delivery) AS numbers
    FROM {{landed_lines}}
    WHERE fiscal_period IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT delivery) > 1
), copies AS (
    SELECT fiscal_period, file_name, numbers, filled,
           count(*) FILTER (delivery = numbers[-1]) AS new, count(*) FILTER (delivery = numbers[-2]) AS old
    FROM corrected LEFT JOIN {{delivered_records}} USING (fiscal_period, file_name)
    GROUP BY ALL
)
SELECT fiscal_period, file_name, numbers[-1] AS delivery, numbers[-2] AS replaced_delivery,
       sum(least(new, old))::BIGINT AS kept, sum(greatest(new - old, 0))::BIGINT AS added,
       sum(greatest(old - new, 0))::BIGINT AS removed
FROM copies
GROUP BY ALL
