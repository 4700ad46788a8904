"""Compare numeric columns against their expected distributions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyhouse.cleaning.outliers import (
    ZSCORE_LIMIT,
    ColumnStats,
    compute_iqr_fences,
    compute_column_stats,
)
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.reshape import union_with_labels
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.quality.grades import pass_or_fail

DRIFT_TOLERANCE = 0.1

# Without this epsilon, floating-point error would put 46.2 just outside a 10% tolerance of 42.
_ROUNDING_ERROR = 1e-14


def is_within_tolerance(actual: Column, expected: float, tolerance: float) -> Column:
    """Return whether ``actual`` is within a relative tolerance of ``expected``. Null evaluates to false."""
    return coalesce(
        F.abs(actual - expected) <= abs(expected) * (tolerance + _ROUNDING_ERROR),
        lit(False),
    )


def build_distribution_report(
    df: DataFrame,
    expected_stats: Mapping[str, ColumnStats],
    tolerance: float = DRIFT_TOLERANCE,
) -> DataFrame:
    """Return one row per column with IQR and z-score outlier counts and drift checks, using finite values only."""

    def profile_column(column: str) -> DataFrame:
        fences = compute_iqr_fences(df, column)
        actual_stats = compute_column_stats(df, column)
        mean = lit(actual_stats.mean).cast("double")
        stddev = lit(actual_stats.deviation).cast("double")
        return df.agg(
            count(finite_or_null(column)).alias("value_count"),
            mean.alias("mean_value"),
            stddev.alias("stddev_value"),
            count_if(fences.is_outlier(column)).alias("iqr_outliers"),
            count_if(actual_stats.deviations_away(column) > ZSCORE_LIMIT).alias(
                "zscore_outliers"
            ),
            is_within_tolerance(mean, expected_stats[column].mean, tolerance).alias(
                "mean_ok"
            ),
            is_within_tolerance(
                stddev, expected_stats[column].deviation, tolerance
            ).alias("stddev_ok"),
        )

    report_df = union_with_labels(
        "column_name", run_concurrently(df.sparkSession, expected_stats, profile_column)
    )
    return report_df.withColumn(
        "status", pass_or_fail(col("mean_ok") & col("stddev_ok"))
    )
