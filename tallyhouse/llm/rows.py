"""Helpers for adding result columns and selecting rows without colliding with the caller's column names."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from tallyhouse.functions.columns import as_columns

ROW_COLUMN = "row"


def pack_columns(names: Sequence[str]) -> Column:
    """Pack the named columns into a struct so they cannot collide with an operator's internal columns."""
    return struct(*as_columns(names)).alias(ROW_COLUMN)


def unpack_columns(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the packed struct and append ``results``, replacing any columns with the same name."""
    columns = {
        name.lower(): col(ROW_COLUMN).getField(name).alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    return df.select(*columns.values())


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns that ``derive_columns`` builds from it."""
    return unpack_columns(
        df.select(pack_columns(df.columns), expr.alias("found")),
        derive_columns(col("found")),
    )


def select_one_row_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``df`` for each value in the ``key`` column of ``keys_df``, which must be unique.

    Duplicates are reduced before the shuffle, and the join reuses that shuffle. This requires the join key types to
    match exactly, including nullability.
    """
    hashable_columns = [
        name for name, data_type in df.dtypes if "map<" not in data_type
    ]
    key = key.cast(keys_df.schema["key"].dataType)
    keyed = df.select(
        pack_columns(df.columns),
        key.alias("key"),
        xxhash64(*as_columns(hashable_columns)).alias("lot"),
    )
    deduplicated = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("lot"))
    ).filter("copy = 1")
    return unpack_columns(deduplicated.join(keys_df.select("key"), "key"))
