SELECT mfr_name, pn, fiscal_period, line_id, partner, url, count(*) OVER (PARTITION BY mfr_name, pn) AS sightings
FROM injection_url
JOIN {{calendar}} USING (report_month)
QUALIFY row_number() OVER (PARTITION BY mfr_name, pn ORDER BY fiscal_period, line_id) = 1
