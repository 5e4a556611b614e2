"""Dashboard queries over the reports. Duplicate rows, including those from join fan-out, are counted as published.

Jobs compute the reports from the inputs or, if ``published_dir`` is set, read the history tables from earlier runs.

Each job aggregates its reports first. Window functions are used only where the calendar or a lookup table bounds the
partition size; for groups that grow with the data, shares are computed with an aggregation and a join.
"""
