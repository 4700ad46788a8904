"""Cast column types safely, so that an invalid value does not affect other rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, explode, when

from tallyhouse.functions.columns import as_column
from tallyhouse.functions.dates import parse_date

FAILED_COLUMNS = "failed_columns"


class ConversionError(ValueError):
    """Raised in strict mode when values cannot be cast to the target type."""


def _cast_column(df: DataFrame, name: str, target_type: str) -> Column:
    """Cast a column, returning null for invalid values.

    Date strings must match yyyy-MM-dd exactly; a plain cast would also accept a bare year or trailing text.
    """
    if target_type == "date" and dict(df.dtypes)[name] == "string":
        return parse_date(name)
    return as_column(name).try_cast(target_type)


def _raise_on_conversion_failures(
    converted_df: DataFrame, target_types: Mapping[str, str]
) -> None:
    failures = (
        converted_df.select(explode(FAILED_COLUMNS).alias("name"))
        .groupBy("name")
        .count()
    )
    if counts := sorted(failures.collect()):
        details = ", ".join(
            f"{count} in {name} to {target_types[name]}" for name, count in counts
        )
        raise ConversionError(f"Values cannot be converted: {details}.")


def convert_types(
    df: DataFrame, target_types: Mapping[str, str], *, strict: bool = False
) -> DataFrame:
    """Cast columns to the target types and add ``failed_columns``, listing each row's failed casts.

    Unknown columns are skipped and invalid values become null. If ``strict``, any failure instead raises
    ``ConversionError`` with the number of invalid values per column.
    """
    cast_exprs = {
        name: _cast_column(df, name, dtype)
        for name, dtype in target_types.items()
        if name in df.columns
    }
    failures = [
        when(as_column(name).isNotNull() & expr.isNull(), name)
        for name, expr in cast_exprs.items()
    ]
    converted_df = df.withColumns(
        {
            **cast_exprs,
            FAILED_COLUMNS: array_compact(array(*failures)).cast("array<string>"),
        }
    )
    if strict:
        _raise_on_conversion_failures(converted_df, target_types)
    return converted_df
