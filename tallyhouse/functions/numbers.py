"""Numeric expressions for monetary amounts, ratios and bucketing.

Monetary amounts are summed as decimals so that totals do not depend on partitioning.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, try_divide, try_mod, when

from tallyhouse.functions.columns import ColumnLike, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def money(value: ColumnLike) -> Column:
    """Cast to ``MONEY``, rounding half-up to cents. Return null for non-finite values or on overflow."""
    return as_column(value).try_cast(MONEY)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value.cast("double")) < float("inf"), value)


def nan_as_null(value: ColumnLike) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    value = as_column(value)
    return when(~isnan(value), value)


def coalesce_zero(value: ColumnLike) -> Column:
    return coalesce(as_column(value), lit(0))


def sum_or_zero(value: ColumnLike) -> Column:
    return coalesce_zero(F.sum(value))


def clamp(
    value: ColumnLike, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp the value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value < lit(low), low).when(value > lit(high), high).otherwise(value)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, result_type: str
) -> Column:
    """Divide two numbers with up to six decimal places, rounding the exact quotient half-up to two places.

    Decimal division already rounds to six places, so double rounding can be off by a cent.
    Truncating the quotient to three places avoids this and preserves the digits needed for rounding.
    Return null if the denominator is zero.
    """
    scaled = as_column(numerator).cast("decimal(33,6)") * 1000
    divisor = as_column(denominator).cast("decimal(33,6)")
    thousandths = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(thousandths / 1000, 2).cast(result_type)


def percentage(
    part: ColumnLike, total: ColumnLike, result_type: str = "decimal(5,2)"
) -> Column:
    """Return ``100 * part / total`` rounded half-up to two places, or null if ``total`` is zero."""
    return rounded_ratio(
        as_column(part).cast("decimal(32,6)") * 100, total, result_type
    )


def growth_percentage(
    value: ColumnLike, baseline: ColumnLike, result_type: str = MONEY_TOTAL
) -> Column:
    """Return the rounded percentage change from ``baseline``, or null if the baseline is null or zero."""
    return percentage(as_column(value) - as_column(baseline), baseline, result_type)


def bucketize(
    value: ColumnLike, upper_bounds: Mapping[str, float], default_label: str
) -> Column:
    """Return the first label whose upper bound exceeds the value, or ``default_label``. Nulls are preserved."""
    value = as_column(value)
    bucket = when(value.isNull(), lit(None))
    for label, upper_bound in upper_bounds.items():
        bucket = bucket.when(value < upper_bound, label)
    return bucket.otherwise(default_label)
