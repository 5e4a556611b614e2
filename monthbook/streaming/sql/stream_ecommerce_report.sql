SELECT * FROM {{report_ecommerce}}
