SELECT fiscal_period, pn, partner, url FROM {{report_ar_urls}} WHERE fiscal_period > 0
UNION ALL
SELECT fiscal_period, txt['pn'], txt['partner'], txt['Url'] FROM {{old_records}} WHERE file_name = 'ar_url_bi.csv'
