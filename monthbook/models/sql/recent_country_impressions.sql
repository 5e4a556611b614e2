-- Each known country's impressions in the six held-out months, and in the same months a year earlier.
WITH taken AS (
    SELECT access_country_name, impressions, fiscal_year * 12 + fiscal_month - 1 AS month, max(month) OVER () AS latest
    FROM inline_fact JOIN {{calendar}} USING (report_month)
    WHERE feed = 'inline' AND access_country_name IS NOT NULL
), asked AS (
    SELECT DISTINCT access_country_name, unnest(generate_series(latest - 5, latest)) AS held_out
    FROM taken
    WHERE month < latest - 5
)
SELECT access_country_name, held_out // 12 * 100 + held_out % 12 + 1 AS fiscal_period,
       coalesce(sum(impressions) FILTER (month = held_out), 0) AS actual,
       coalesce(sum(impressions) FILTER (month = held_out - 12), 0) AS last_year
FROM asked JOIN taken USING (access_country_name)
GROUP BY access_country_name, held_out
