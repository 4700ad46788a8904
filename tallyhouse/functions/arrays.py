"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, array_compact, coalesce, lit

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.numbers import MONEY_TOTAL


def coalesce_empty(values: ColumnLike) -> Column:
    return coalesce(as_column(values), array())


def drop_null_elements(values: ColumnLike) -> Column:
    """Remove null elements from an array, treating a null array as empty."""
    return coalesce_empty(array_compact(values))


def money_total(amounts: ColumnLike) -> Column:
    """Sum an array of monetary amounts exactly. Return 0 if it is empty, or null if it or any element is null."""
    zero = lit(0).cast(MONEY_TOTAL)
    return aggregate(
        amounts, zero, lambda total, amount: (total + amount).cast(MONEY_TOTAL)
    )
