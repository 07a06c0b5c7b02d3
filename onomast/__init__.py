"""Forename and surname statistics on Spark: builds ranked tables and reports from heterogeneous data releases."""

__version__ = "0.1.0"
