"""Jobs that write output: report publishing, the monthly run, backfills, reloads and repairs.

Every job function takes a SparkSession, the input data directory and an optional output directory. Writes complete
before the function returns, and the result is read back from the stored output.
"""
