"""Retail data engineering on Spark: a layered warehouse, cleaning, data quality and analytics."""

__version__ = "0.1.0"
