"""Multi-class classification of large tables on Spark, with jobs for water pump records."""

__version__ = "0.1.0"
