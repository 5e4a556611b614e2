SELECT * EXCLUDE (origin) FROM {{priced_ecommerce}} WHERE origin = 'table'
