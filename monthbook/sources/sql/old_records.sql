-- The records of the old history files.
SELECT * FROM {{delivered_records}} WHERE is_old
