"""Statuses, scores and grades, shared by all quality reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.numbers import bucketize, safe_divide

PASS, FAIL = "PASS", "FAIL"

# Exclusive upper bound of each grade, checked in order. Scores of 95 or higher get the top grade.
GRADE_THRESHOLDS = {"F": 60, "D": 70, "C": 80, "B": 90, "A": 95}
TOP_GRADE = "A+"


def pass_or_fail(condition: Column) -> Column:
    return when(condition, PASS).otherwise(FAIL)


def with_score(counts_df: DataFrame) -> DataFrame:
    """Add ``score``, which is ``passed_rows`` as a percentage of ``total_rows``, and its ``grade``."""
    scored_df = counts_df.withColumn(
        "score", safe_divide(col("passed_rows") * 100, "total_rows")
    )
    return scored_df.withColumn(
        "grade", bucketize("score", GRADE_THRESHOLDS, TOP_GRADE)
    )
