"""Subtotals, pivots, unions and flattening."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    grouping,
    inline,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import as_column

GRAND_TOTAL = "total"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a column that holds each one's label."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates, such as one per column, in a single scan and return one row per struct."""
    return df.agg(array(*agg_structs).alias("records")).select(inline("records"))


def rollup_levels(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the ROLLUP grouping sets: every prefix of the dimensions, most granular first."""
    return [tuple(dimensions[:depth]) for depth in range(len(dimensions), -1, -1)]


def cube_levels(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the CUBE grouping sets: every subset of the dimensions, most granular first."""
    return [
        level
        for size in range(len(dimensions), -1, -1)
        for level in combinations(dimensions, size)
    ]


def level_name(level: Sequence[str]) -> str:
    return "+".join(level) or GRAND_TOTAL


def compute_subtotals(
    df: DataFrame, levels: Sequence[Sequence[str]], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate at several levels at once using grouping sets.

    ``grouped_by`` holds each row's level, which distinguishes subtotal rows from nulls in the source data.
    """
    dimensions = list(dict.fromkeys(name for level in levels for name in level))
    level_label = concat_ws(
        "+", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    totals_df = df.groupingSets([list(level) for level in levels], *dimensions).agg(
        when(level_label == "", GRAND_TOTAL).otherwise(level_label).alias("grouped_by"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return totals_df.select("grouped_by", *dimensions, *measures)


def _collect_pivot_values(df: DataFrame, pivot_col: str) -> list:
    """Collect the column's distinct non-null values. Raise rather than truncate if they exceed the pivot limit."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.select(pivot_col).dropna().distinct().orderBy(pivot_col).take(max_values + 1)
    )
    if len(rows) > max_values:
        raise ValueError(
            f"{pivot_col} has more than {max_values} values; list the ones to turn into columns."
        )
    return [value for (value,) in rows]


def pivot_table(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    measures: Mapping[str, Column],
    values: Sequence | None = None,
    fill_value: object = 0,
) -> DataFrame:
    """Pivot to one row per index and one column per value, defaulting to all distinct non-null values.

    Each column is named after its value, with a ``_<measure>`` suffix if there are several measures.
    """
    values = _collect_pivot_values(df, pivot_col) if values is None else list(values)
    if not values:
        return df.select(*index_cols).distinct()
    aggregated_df = df.groupBy(*index_cols, pivot_col).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    pivoted_df = (
        aggregated_df.groupBy(*index_cols)
        .pivot(pivot_col, values)
        .agg(*[F.max(name) for name in measures])
    )
    output_cols = [
        f"{value}_{name}" if len(measures) > 1 else str(value)
        for value in values
        for name in measures
    ]
    # Rename by position, because values that differ only in case produce ambiguous column names in Spark.
    temp_cols = [f"_cell_{position}" for position in range(len(output_cols))]
    filled_cols = [
        coalesce(temp_col, lit(fill_value)).alias(name)
        for temp_col, name in zip(temp_cols, output_cols, strict=True)
    ]
    return pivoted_df.toDF(*index_cols, *temp_cols).select(*index_cols, *filled_cols)


def flatten(df: DataFrame, separator: str | None = "_") -> DataFrame:
    """Recursively flatten struct fields into top-level columns.

    Each column name is the field path joined with ``separator``, or just the leaf name if there is no separator.
    """

    def get_leaf_columns(column: Column, data_type, path: list[str]) -> list[Column]:
        if not isinstance(data_type, StructType):
            return [column.alias(separator.join(path) if separator else path[-1])]
        return [
            leaf
            for field in data_type
            for leaf in get_leaf_columns(
                column[field.name], field.dataType, [*path, field.name]
            )
        ]

    return df.select(
        [
            leaf
            for field in df.schema
            for leaf in get_leaf_columns(
                as_column(field.name), field.dataType, [field.name]
            )
        ]
    )
