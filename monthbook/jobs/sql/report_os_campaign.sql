SELECT * FROM {{enriched_os_campaign}} WHERE partner IS NOT NULL
