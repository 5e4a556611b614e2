"""Monthly partner-marketing reports on Spark: clean, enrich, store by fiscal month and publish."""

__version__ = "0.1.0"
