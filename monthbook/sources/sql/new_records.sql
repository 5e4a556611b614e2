-- The records of the latest deliveries in valid folders.
SELECT * FROM {{delivered_records}} WHERE NOT is_old AND is_current
