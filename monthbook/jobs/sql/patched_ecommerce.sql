-- E-commerce rows of the feed table and of the extracts, patched, with their price key and their fate in the report.
WITH feed AS (
    SELECT 'table' AS origin, c.fiscal_period, f.* EXCLUDE (report_month, landed_at)
    FROM ecomm_fact AS f JOIN {{calendar}} AS c USING (report_month)
    UNION ALL BY NAME
    SELECT 'files' AS origin, * EXCLUDE (file_id, line_no) FROM {{ingest_feed_files}}
), patched AS (
    SELECT * REPLACE (CASE subscriber_id WHEN 'f00d0001' THEN 'Patch One' WHEN 'f00d0002' THEN 'Patch Two'
                                         WHEN 'f00d0003' THEN 'Patch Three' ELSE partner END AS partner)
    FROM feed
)
SELECT *,
       coalesce(level_1, 'nan') || coalesce(level_2, '') AS concat_key,
       CASE WHEN partner IS NULL THEN 'no_partner'
            WHEN starts_with(partner, '1W') THEN 'internal'
            WHEN starts_with(partner, 'Dev Sandbox') THEN 'sandbox'
            WHEN program IS NULL THEN 'no_program'
            WHEN contains(program, 'PLEASE_CHECK') THEN 'flagged_program'
            ELSE 'kept' END AS fate
FROM patched
