"""Drop or fill missing values."""

from collections.abc import Mapping, Sequence
from enum import Enum
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, lit

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.numbers import finite_or_null, nan_as_null
from tallyhouse.operators.ordered import fill_nulls_in_order
from tallyhouse.operators.statistics import compute_exact_quantiles, compute_mode

_FLOATING_TYPES = ("float", "double")


class FillMethod(Enum):
    """Methods for handling missing values. Any other value in a strategy is used as a constant fill value."""

    DROP = "drop"
    MEAN = "mean"
    MEDIAN = "median"
    MODE = "mode"
    FORWARD = "forward"
    BACKWARD = "backward"


def non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in _FLOATING_TYPES
        }
    )


def known_value(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, since both represent a missing value."""
    return (
        nan_as_null(name)
        if dict(df.dtypes)[name] in _FLOATING_TYPES
        else as_column(name)
    )


def count_non_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count how many of the given columns are neither null nor NaN in each row."""
    return sum(known_value(df, name).isNotNull().cast("int") for name in columns)


def meets_non_missing_threshold(
    df: DataFrame, columns: Sequence[str] | None = None, at_least: int | None = None
) -> Column:
    """Check whether a row has ``at_least`` or more non-missing values in ``columns``. By default, require all."""
    columns = columns or df.columns
    return count_non_missing(df, columns) >= (
        len(columns) if at_least is None else at_least
    )


def _get_fill_value(df: DataFrame, name: str, method: object) -> Column:
    match method:
        case FillMethod.MEAN:
            return df.agg(avg(as_column(name))).scalar()
        case FillMethod.MEDIAN:
            return compute_exact_quantiles(df, name, {"median": 0.5}).scalar()
        case FillMethod.MODE:
            return compute_mode(df, name).select(as_column(name)).scalar()
    return lit(method)


def _apply_fill_methods(
    df: DataFrame, methods: Mapping[str, object], order_by: Sequence[ColumnLike]
) -> DataFrame:
    forward = {
        name: name for name, method in methods.items() if method is FillMethod.FORWARD
    }
    backward = {
        name: name for name, method in methods.items() if method is FillMethod.BACKWARD
    }
    if (forward or backward) and not order_by:
        raise ValueError(
            "Filling forward or backward needs an order, because a table has none of its own."
        )
    filled_df = df.withColumns(
        {
            name: coalesce(as_column(name), _get_fill_value(df, name, method))
            for name, method in methods.items()
            if name not in forward and name not in backward
        }
    )
    return fill_nulls_in_order(filled_df, order_by, forward=forward, backward=backward)


def handle_missing(
    df: DataFrame, strategy: Mapping[str, object], order_by: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Handle missing values with a ``FillMethod`` or constant per column, skipping columns not in ``df``.

    Entries are applied in order, so statistics after a ``DROP`` use only the remaining rows. Mean or median
    imputation widens integer columns to double. ``order_by`` sets the row order for ``FORWARD`` and ``BACKWARD``.
    """
    entries = [
        (name, method) for name, method in strategy.items() if name in df.columns
    ]
    df = df.withColumns({name: known_value(df, name) for name, _ in entries})
    for is_drop, group in groupby(
        entries, key=lambda entry: entry[1] is FillMethod.DROP
    ):
        methods = dict(group)
        df = (
            df.filter(meets_non_missing_threshold(df, list(methods)))
            if is_drop
            else _apply_fill_methods(df, methods, order_by)
        )
    return df
