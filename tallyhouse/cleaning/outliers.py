"""Detect, remove or cap numeric outliers. Statistics are computed over finite values only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.numbers import clamp, finite_or_null
from tallyhouse.operators.reshape import aggregate_to_rows
from tallyhouse.operators.statistics import compute_exact_quantiles
from tallyhouse.plans.concurrency import run_concurrently

IQR_MULTIPLIER = 1.5
ZSCORE_LIMIT = 3.0

_ACCURACY = 10_000


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


@dataclass(frozen=True)
class Fences:
    """Inclusive bounds for non-outlier values. Both are None if the column has no finite values."""

    lower: float | None
    upper: float | None

    def is_outlier(self, value: ColumnLike) -> Column:
        """Check whether the value is outside the fences. Return null for missing or non-finite values."""
        return ~finite_or_null(value).between(
            _double_literal(self.lower), _double_literal(self.upper)
        )

    def keeps(self, value: ColumnLike) -> Column:
        return coalesce(~self.is_outlier(value), lit(False))

    def capped(self, value: ColumnLike) -> Column:
        return clamp(finite_or_null(value), self.lower, self.upper)


@dataclass(frozen=True)
class Quartiles:
    """A column's first and third quartiles. Both are None if the column has no finite values."""

    first: float | None = None
    third: float | None = None

    def fences(self, multiplier: float = IQR_MULTIPLIER) -> Fences:
        if self.first is None:
            return Fences(None, None)
        margin = multiplier * (self.third - self.first)
        return Fences(self.first - margin, self.third + margin)


@dataclass(frozen=True)
class ColumnStats:
    """A column's mean and sample standard deviation; None where undefined."""

    mean: float | None
    deviation: float | None

    def deviations_away(self, value: ColumnLike) -> Column:
        """Return the absolute z-score, or null if the standard deviation is 0 or undefined."""
        return try_divide(
            F.abs(finite_or_null(value) - _double_literal(self.mean)),
            _double_literal(self.deviation),
        )

    def keeps(self, value: ColumnLike, threshold: float = ZSCORE_LIMIT) -> Column:
        return coalesce(self.deviations_away(value) < threshold, lit(False))


def resolve_threshold(method: str, threshold: float | None) -> float:
    """Return ``threshold`` if set, otherwise the default for the method (``iqr`` or ``zscore``)."""
    defaults = {"iqr": IQR_MULTIPLIER, "zscore": ZSCORE_LIMIT}
    if method not in defaults:
        raise ValueError(f"method must be 'iqr' or 'zscore', not {method!r}.")
    return defaults[method] if threshold is None else threshold


def compute_quartiles(
    df: DataFrame, columns: Sequence[str], *, exact: bool = True
) -> dict[str, Quartiles]:
    """Compute each column's quartiles. Exact quartiles are interpolated and require one sort per column.

    Approximate quartiles take a single scan for all columns and have a relative rank error of at most 1/10,000.
    """
    finite_values = {
        column: finite_or_null(column).cast("double") for column in columns
    }
    if not exact:
        approx_df = df.agg(
            *[
                percentile_approx(value, [0.25, 0.75], _ACCURACY)
                for value in finite_values.values()
            ]
        )
        return {
            column: Quartiles(*pair or ())
            for column, pair in zip(finite_values, approx_df.first(), strict=True)
        }

    def compute_column_quartiles(column: str) -> Quartiles:
        quartiles_df = compute_exact_quantiles(
            df.select(finite_values[column].alias("value")),
            "value",
            {"first": 0.25, "third": 0.75},
        )
        return Quartiles(*quartiles_df.first())

    return run_concurrently(df.sparkSession, finite_values, compute_column_quartiles)


def compute_iqr_fences(
    df: DataFrame,
    column: str,
    multiplier: float = IQR_MULTIPLIER,
    *,
    exact: bool = True,
) -> Fences:
    """Compute fences ``multiplier * IQR`` below Q1 and above Q3, using exact or approximate quartiles."""
    return compute_quartiles(df, [column], exact=exact)[column].fences(multiplier)


def mean_and_stddev(column: ColumnLike) -> tuple[Column, Column]:
    """Return aggregate expressions for the mean and sample standard deviation.

    Constant columns are special-cased because floating-point error from merging partial aggregates would give
    them a tiny nonzero standard deviation.
    """
    value = finite_or_null(column).cast("double")
    is_constant = (F.min(value) == F.max(value)) & (count(value) > 1)
    mean = when(is_constant, F.min(value)).otherwise(avg(value))
    return mean, when(is_constant, 0.0).otherwise(stddev_samp(value))


def compute_column_stats(df: DataFrame, column: str) -> ColumnStats:
    return ColumnStats(*df.agg(*mean_and_stddev(column)).first())


def remove_outliers(
    df: DataFrame,
    column: str,
    method: str = "iqr",
    threshold: float | None = None,
    *,
    exact: bool = True,
) -> DataFrame:
    """Keep rows within the IQR fences (``iqr``) or below an absolute z-score threshold (``zscore``).

    Rows with missing or non-finite values are also dropped. ``zscore`` drops all rows if the column is constant.
    """
    threshold = resolve_threshold(method, threshold)
    if method == "iqr":
        return df.filter(
            compute_iqr_fences(df, column, threshold, exact=exact).keeps(column)
        )
    return df.filter(compute_column_stats(df, column).keeps(column, threshold))


def cap_outliers(
    df: DataFrame, quartiles_by_column: Mapping[str, Quartiles]
) -> DataFrame:
    """Cast the columns to double and cap them at their IQR fences. Non-finite values become null."""
    return df.withColumns(
        {
            column: quartiles.fences().capped(as_column(column).cast("double"))
            for column, quartiles in quartiles_by_column.items()
        }
    )


def build_capping_report(
    df: DataFrame, capped_df: DataFrame, quartiles_by_column: Mapping[str, Quartiles]
) -> DataFrame:
    """Return one row per column with its quartiles, fences, outlier counts, and mean and row count after capping."""

    def build_input_metrics(column: str, quartiles: Quartiles) -> Column:
        value = finite_or_null(column).cast("double")
        fences = quartiles.fences()
        return struct(
            lit(column).alias("column_name"),
            count(value).alias("value_count"),
            _double_literal(quartiles.first).alias("q1"),
            _double_literal(quartiles.third).alias("q3"),
            _double_literal(fences.lower).alias("lower_fence"),
            _double_literal(fences.upper).alias("upper_fence"),
            count_if(value < _double_literal(fences.lower)).alias("raised_rows"),
            count_if(value > _double_literal(fences.upper)).alias("lowered_rows"),
        )

    def build_output_metrics(column: str) -> Column:
        metrics = avg(as_column(column)).alias("capped_mean"), count("*").alias(
            "stored_rows"
        )
        return struct(lit(column).alias("column_name"), *metrics)

    input_metrics_df = aggregate_to_rows(
        df, [build_input_metrics(*entry) for entry in quartiles_by_column.items()]
    )
    return input_metrics_df.join(
        aggregate_to_rows(
            capped_df, [build_output_metrics(column) for column in quartiles_by_column]
        ),
        "column_name",
    )


def flag_outliers(df: DataFrame, column: str) -> DataFrame:
    """Add columns for the IQR fences, outlier flag, capped value and whether each removal method keeps the row."""
    fences = compute_iqr_fences(df, column)
    return df.withColumns(
        {
            "lower_fence": _double_literal(fences.lower),
            "upper_fence": _double_literal(fences.upper),
            "is_outlier": fences.is_outlier(column),
            f"{column}_capped": fences.capped(column),
            "kept_iqr": fences.keeps(column),
            "kept_zscore": compute_column_stats(df, column).keeps(column),
        }
    )
