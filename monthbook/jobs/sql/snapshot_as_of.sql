-- For the folder 2-2024.
SELECT * FROM {{report_inline_content}} WHERE fiscal_period <= 202402
