"""Conversions between column names and columns, and conditions over several of them."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str
Names = str | Sequence[str]


def as_column(value: ColumnLike) -> Column:
    """A column as it is, or the top-level column of that exact name, dots and spaces included."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def as_columns(values: Sequence[ColumnLike]) -> list[Column]:
    return [as_column(value) for value in values]


def as_names(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """A name written as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[ColumnLike]) -> Column:
    return reduce(operator.and_, map(as_column, conditions))


def all_not_null(values: Iterable[ColumnLike]) -> Column:
    return all_of(as_column(value).isNotNull() for value in values)
