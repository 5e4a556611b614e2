SELECT fiscal_period, partner, access_country_name, mfr_name, pn, impression
FROM {{enriched_os_campaign}}
WHERE partner IS NULL AND impression > 1000
