"""Data cleaning for any DataFrame: deduplication, missing values, text standardization, type conversion and outliers.

Steps can be used individually or chained into a pipeline with a per-step report.
"""
