-- Every candidate for the URL registry, numbered within its product from the first.
WITH sightings AS (
    SELECT fiscal_period, mfr_name, sponsor, pn, access_country_name, requested_language, partner, url, template_name,
           inj, 0 AS file_id, line_id AS line_no
    FROM injection_url JOIN {{calendar}} USING (report_month)
    UNION ALL
    SELECT 0, txt['mfr_name'], txt['Sponsor'], txt['ClearMfPn'], txt['access_country_name'], txt['requested_language'],
           txt['partner_name'], txt['Url'], txt['template'], whole['inj'], file_id, line_no
    FROM {{old_records}}
    WHERE file_name = 'injection_url_raw.csv'
)
SELECT * EXCLUDE (file_id, line_no),
       row_number() OVER (PARTITION BY mfr_name, pn ORDER BY fiscal_period, file_id, line_no) AS sighting,
       min(fiscal_period) OVER (PARTITION BY mfr_name, pn) AS first_period
FROM sightings
