"""Top-k, ranking and ntile operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    row_number,
    struct,
    try_divide,
)

from tallyhouse.functions.columns import ColumnLike, as_column, as_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows, with_running_sums
from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import materialize_unless_small

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _get_group_limit_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING))


def get_top_k(
    df: DataFrame, order_by: Sequence[ColumnLike], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps its local top ``k``, which avoids a full sort."""
    order_by = as_columns(order_by)
    top_df = df.orderBy(order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def paginate(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    skip: int,
    size: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return one page of sorted rows with their global rank. Large offsets use distributed row numbering."""
    if skip + size <= _get_group_limit_threshold(df):
        return get_top_k(df, order_by, skip + size, rank_col).filter(
            col(rank_col) > skip
        )
    ranked_df = get_top_k_per_group(df, [], order_by, skip + size, rank_col)
    return ranked_df.filter(col(rank_col) > skip).select(
        as_columns([rank_col, *df.columns])
    )


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    Spark rewrites the rank filter as a window group limit that runs before the shuffle, so a skewed group
    shuffles only its top rows from each input partition. This optimization applies only up to the session's
    threshold; a larger ``k`` falls back to distributed row numbering.
    """
    if k > _get_group_limit_threshold(df):
        ranked_df = number_rows(
            df, order_by, group_cols, position=rank_col, size="_size"
        ).drop("_size")
        return ranked_df.filter(col(rank_col) <= k).withColumn(
            rank_col, col(rank_col).cast("int")
        )
    window = Window.partitionBy(*as_columns(group_cols)).orderBy(*as_columns(order_by))
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def get_top_k_per_group_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's top ``k`` rows by descending value, including ties. Nulls rank last.

    Only the counts of a group's ``k`` highest values reach a single task, however many rows tie. Scans the input twice.
    """
    keys = [*group_cols, column]
    descending_order = as_column(column).desc()
    counts_df = df.groupBy(as_columns(keys)).agg(count("*").alias("_rows"))
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*as_columns(group_cols)).orderBy(descending_order)
    )
    ranks_df = get_top_k_per_group(
        counts_df, group_cols, [descending_order], k, "_place"
    ).select(*as_columns(keys), (cumulative_count - col("_rows") + 1).alias(rank_col))
    top_ranks_df = materialize_unless_small(
        ranks_df.filter(col(rank_col) <= k).withColumn(
            rank_col, col(rank_col).cast("int")
        )
    )
    return lookup_join(df, top_ranks_df, keys, nulls_match=True)


def ntile_from_position(
    position: ColumnLike, size: ColumnLike, num_buckets: int
) -> Column:
    """Return the ntile bucket for a 1-based row position. Bucket sizes differ by at most one row, larger first."""
    index = as_column(position) - 1
    size = as_column(size)
    small_bucket_size = floor(size / num_buckets)
    num_large_buckets = size % num_buckets
    large_bucket_index = floor(index / (small_bucket_size + 1))
    small_bucket_index = floor(try_divide(index - num_large_buckets, small_bucket_size))
    return (greatest(large_bucket_index, small_bucket_index) + 1).cast("int")


def with_ntile(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnLike],
    num_buckets: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an ``ntile`` column without moving a whole group into a single task."""
    numbered_df = number_rows(
        df, order_by, group_cols, position="_position", size="_size"
    )
    return numbered_df.withColumn(
        output_col, ntile_from_position("_position", "_size", num_buckets)
    ).drop("_position", "_size")


def with_ntiles(
    df: DataFrame, orderings: Mapping[str, Sequence[ColumnLike]], num_buckets: int
) -> DataFrame:
    """Add a global ``ntile`` column per ordering. Each ordering must be ascending and end in a unique column.

    Concurrent jobs sort only the keys to find the bucket boundaries. Rows are then compared with these
    few boundaries in a single projection. Scans the input several times.
    """

    def build_sort_key(name: str) -> Column:
        return struct(
            *[
                column.alias(f"part_{index}")
                for index, column in enumerate(as_columns(orderings[name]))
            ]
        )

    def compute_ntile(name: str) -> Column:
        keys_df = df.select(build_sort_key(name).alias("key"))
        numbered_df = number_rows(
            keys_df.select("key.*"), keys_df.schema["key"].dataType.names
        )
        position = col("position")
        is_boundary = (position > 1) & (
            ntile_from_position(position, "group_size", num_buckets)
            > ntile_from_position(position - 1, "group_size", num_buckets)
        )
        boundaries = (
            numbered_df.filter(is_boundary).drop("position", "group_size").collect()
        )
        boundary_flags = (
            build_sort_key(name)
            >= struct(*map(lit, boundary)).cast(keys_df.schema["key"].dataType)
            for boundary in boundaries
        )
        return sum((flag.cast("int") for flag in boundary_flags), lit(1))

    return df.withColumns(run_concurrently(df.sparkSession, orderings, compute_ntile))


def compute_rank_statistics(
    df: DataFrame, column: str, group_cols: Sequence[str] = (), total: str | None = None
) -> DataFrame:
    """Return one row per group and distinct non-null value, with counts of the rows and values above and below it.

    Rank, dense rank, percent rank, cumulative distribution and quantiles can all be derived from the columns
    ``rows_equal``, ``rows_below``, ``rows_above``, ``values_below``, ``values_above`` and ``group_rows``.
    If given, ``total`` names an additional column holding the sum of the group's values.
    """
    keys = as_columns([*group_cols, column])
    counts_df = (
        df.filter(as_column(column).isNotNull())
        .groupBy(keys)
        .agg(count("*").alias("rows_equal"))
    )
    sum_exprs = {"_sum": col("rows_equal") * as_column(column)} if total else {}
    cumulative_df = with_running_sums(
        counts_df,
        [column],
        {"_rows": "rows_equal", "_values": lit(1), **sum_exprs},
        group_cols,
    )
    return cumulative_df.select(
        *keys,
        "rows_equal",
        (col("_rows") - col("rows_equal")).alias("rows_below"),
        (col("_rows_total") - col("_rows")).alias("rows_above"),
        (col("_values") - 1).alias("values_below"),
        (col("_values_total") - col("_values")).alias("values_above"),
        col("_rows_total").alias("group_rows"),
        *[col(f"{name}_total").alias(total) for name in sum_exprs],
    )


def with_rank_statistics(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the columns from ``compute_rank_statistics``, dropping rows where ``column`` is null."""
    rank_stats_df = materialize_unless_small(
        compute_rank_statistics(df, column, group_cols)
    )
    return lookup_join(df, rank_stats_df, [*group_cols, column], nulls_match=True)
