SELECT * FROM {{report_publisher}} WHERE fiscal_period > 0
