SELECT fiscal_period, count(*) AS offered, count(*) FILTER (sighting = 1) AS inserted,
       count(*) FILTER (first_period < fiscal_period) AS already_known,
       count(*) FILTER (first_period = fiscal_period AND sighting > 1) AS repeated,
       (sum(inserted) OVER (ORDER BY fiscal_period))::BIGINT AS registry_rows
FROM {{url_sightings}}
GROUP BY fiscal_period
