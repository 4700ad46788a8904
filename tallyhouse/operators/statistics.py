"""Quantiles and modes.

Spark's built-in ``percentile`` and ``mode`` hold all distinct values of a group in a single task's memory.
These implementations compute value counts first and keep them distributed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, floor, when

from tallyhouse.functions.columns import as_column, as_columns
from tallyhouse.operators.ranking import get_top_k_per_group, compute_rank_statistics

QUARTILES_AND_P95 = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def compute_exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, interpolated at position ``p * (n - 1)``.

    Groups with only nulls are omitted. Without grouping columns, the result always has one row.
    """
    first_index = col("rows_below")
    last_index = first_index + col("rows_equal") - 1

    def get_value_at(index: Column) -> Column:
        return F.max(
            when(
                index.between(first_index, last_index), as_column(column).cast("double")
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (col("group_rows") - 1) * probability
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return when(low == high, low).otherwise(
            low + F.max(position - floor(position)) * (high - low)
        )

    rank_stats_df = compute_rank_statistics(df, column, group_cols)
    return rank_stats_df.groupBy(as_columns(group_cols)).agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )


def compute_mode(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's most frequent non-null value and its ``occurrences``, breaking ties by smallest value."""
    non_null_df = df.filter(as_column(column).isNotNull())
    counts_df = non_null_df.groupBy(as_columns([*group_cols, column])).agg(
        count("*").alias("occurrences")
    )
    order_by = [desc("occurrences"), as_column(column)]
    if not group_cols:
        return counts_df.orderBy(order_by).limit(1)
    return get_top_k_per_group(counts_df, group_cols, order_by, 1, "_rank").drop(
        "_rank"
    )
