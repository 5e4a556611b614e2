WITH asked AS (
    SELECT unnest(['partner_map', 'product_map', 'geo_map']) AS lookup,
           unnest([partner, pn, access_country_name]) AS lookup_key, impressions, fiscal_period
    FROM (SELECT report_month, partner, pn, access_country_name, impressions FROM inline_fact
          UNION ALL SELECT report_month, partner, pn, access_country_name, impression FROM logo_fact)
    JOIN {{calendar}} USING (report_month)
)
SELECT lookup, lookup_key, count(*) AS feed_rows, coalesce(sum(impressions), 0)::BIGINT AS traffic,
       min(fiscal_period) AS first_period, max(fiscal_period) AS last_period,
       row_number() OVER (PARTITION BY lookup ORDER BY traffic DESC, lookup_key) AS priority
FROM asked
ANTI JOIN {{lookup_entries}} USING (lookup, lookup_key)
WHERE lookup_key IS NOT NULL
GROUP BY lookup, lookup_key
