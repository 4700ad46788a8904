"""Order-dependent calculations over groups of any size, including the whole table.

A plain window processes each group in a single task. These operators range-partition the table into evenly sized
*slices* of consecutive rows. Each slice is computed independently, and per-slice summaries propagate totals or
values between slices. ``order`` must define a total order within each group, so end it with a unique tiebreaker.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnLike, as_column, as_columns
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import SALT_COUNT, hot_keys, mark_hot_keys
from tallyhouse.plans.scratch import materialize, materialize_unless_small
from tallyhouse.plans.sizing import get_shuffle_partitions

_GROUP = "_group"
_SLICE = "_slice"
_SEQUENCE = "_sequence"
_GROUP_SLICE_KEYS = [_GROUP, _SLICE]

# Blocks are hash-partitioned, so the load is balanced only if there are many blocks per partition.
_BLOCKS_PER_PARTITION = 64


def _assign_slices(
    frame: DataFrame, order: Sequence[ColumnLike], group_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a group key, a slice ID and a consecutive sequence number within each slice.

    The result is materialized because recomputing it could produce different partition boundaries.
    """
    sort_keys = as_columns([*group_cols, *order])
    return materialize(
        frame.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                _GROUP: struct(*as_columns(group_cols)) if group_cols else lit(0),
                _SLICE: spark_partition_id(),
                _SEQUENCE: monotonically_increasing_id(),
            }
        )
    )


def _preceding_slices_window(direction: Callable[[str], Column] = asc) -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(direction(_SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_window(direction: Callable[[str], Column] = asc) -> WindowSpec:
    window = Window.partitionBy(*_GROUP_SLICE_KEYS).orderBy(direction(_SEQUENCE))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_slice_carryover(
    sliced_df: DataFrame,
    slice_aggs: Mapping[str, Column],
    carryovers: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each group per slice, then join the values carried over from other slices back to the rows.

    Only a slice's first and last groups can span multiple slices, so at most two rows per slice are broadcast.
    """
    carryover_df = (
        sliced_df.groupBy(*_GROUP_SLICE_KEYS)
        .agg(*[agg_expr.alias(name) for name, agg_expr in slice_aggs.items()])
        .withColumns(
            {**carryovers, "_slices": count("*").over(Window.partitionBy(_GROUP))}
        )
        .filter(col("_slices") > 1)
        .select(*_GROUP_SLICE_KEYS, *carryovers)
    )
    # Each slice is one file and gets its own task; hash partitioning on so few keys would give some tasks several.
    num_partitions = max(
        len(sliced_df.inputFiles()),
        sliced_df.sparkSession.sparkContext.defaultParallelism,
    )
    return sliced_df.repartitionById(num_partitions, _SLICE).join(
        broadcast(carryover_df), _GROUP_SLICE_KEYS, "left"
    )


def number_rows(
    frame: DataFrame,
    order: Sequence[ColumnLike],
    group_cols: Sequence[str] = (),
    *,
    position: str = "position",
    size: str = "group_size",
) -> DataFrame:
    """Add the 1-based row number within each group and the group's row count."""
    sliced_df = _assign_slices(frame, order, group_cols)
    preceding_rows = coalesce_zero(F.sum("_rows").over(_preceding_slices_window()))
    offsets_df = (
        sliced_df.groupBy(*_GROUP_SLICE_KEYS)
        .agg(F.min(_SEQUENCE).alias("_first"), count("*").alias("_rows"))
        .select(
            *_GROUP_SLICE_KEYS,
            (preceding_rows + 1 - col("_first")).alias("_offset"),
            F.sum("_rows").over(Window.partitionBy(_GROUP)).alias(size),
        )
    )
    if group_cols:
        numbered_df = lookup_join(
            sliced_df,
            materialize_unless_small(offsets_df),
            _GROUP_SLICE_KEYS,
            spread_by=_SEQUENCE,
        )
    else:
        numbered_df = sliced_df.join(
            broadcast(offsets_df), _GROUP_SLICE_KEYS
        )  # Only one offset row per slice.
    numbered_df = numbered_df.withColumn(position, col(_SEQUENCE) + col("_offset"))
    return numbered_df.select(as_columns([*frame.columns, position, size]))


def with_running_sums(
    frame: DataFrame,
    order: Sequence[ColumnLike],
    sums: Mapping[str, ColumnLike],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum ``<name>``, including the current row, and a group total ``<name>_total`` for each of ``sums``.

    Nulls are treated as 0.
    """
    slice_aggs, carryovers, output_cols = {}, {}, {}
    for index, (name, value) in enumerate(sums.items()):
        slice_sum_col = f"_sum_{index}"
        preceding_sum_col = f"_before_{index}"
        total_col = f"_total_{index}"
        sum_expr = F.sum(coalesce_zero(value))
        slice_aggs[slice_sum_col] = sum_expr
        carryovers[preceding_sum_col] = F.sum(slice_sum_col).over(
            _preceding_slices_window()
        )
        carryovers[total_col] = F.sum(slice_sum_col).over(Window.partitionBy(_GROUP))
        output_cols[name] = coalesce_zero(preceding_sum_col) + sum_expr.over(
            _cumulative_window()
        )
        output_cols[f"{name}_total"] = coalesce(
            total_col, sum_expr.over(Window.partitionBy(*_GROUP_SLICE_KEYS))
        )
    sliced_df = _with_slice_carryover(
        _assign_slices(frame, order, group_cols), slice_aggs, carryovers
    )
    return sliced_df.withColumns(output_cols).drop(
        *_GROUP_SLICE_KEYS, _SEQUENCE, *carryovers
    )


def fill_nulls_in_order(
    frame: DataFrame,
    order: Sequence[ColumnLike],
    group_cols: Sequence[str] = (),
    *,
    forward: Mapping[str, ColumnLike] | None = None,
    backward: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Set each named column to its expression, forward- or backward-filling nulls with the nearest non-null value."""
    fill_specs = [
        (name, as_column(value), asc, max_by) for name, value in (forward or {}).items()
    ]
    fill_specs += [
        (name, as_column(value), desc, min_by)
        for name, value in (backward or {}).items()
    ]
    if not fill_specs:
        return frame
    slice_aggs, carryovers, output_cols = {}, {}, {}
    for index, (name, value, direction, boundary_agg) in enumerate(fill_specs):
        boundary_col = f"_edge_{index}"
        carryover_col = f"_carried_{index}"
        slice_aggs[boundary_col] = boundary_agg(
            value, when(value.isNotNull(), col(_SEQUENCE))
        )
        carryovers[carryover_col] = last(boundary_col, ignorenulls=True).over(
            _preceding_slices_window(direction)
        )
        output_cols[name] = coalesce(
            last(value, ignorenulls=True).over(_cumulative_window(direction)),
            carryover_col,
        )
    sliced_df = _with_slice_carryover(
        _assign_slices(frame, order, group_cols), slice_aggs, carryovers
    )
    return sliced_df.withColumns(output_cols).drop(
        *_GROUP_SLICE_KEYS, _SEQUENCE, *carryovers
    )


def _build_overlapping_blocks(
    frame: DataFrame,
    order: Sequence[ColumnLike],
    group_cols: Sequence[str],
    before: int,
    after: int,
) -> DataFrame:
    """Split each group into blocks of consecutive rows, replicating the adjacent rows that their window frames need."""
    numbered_df = number_rows(
        frame, order, group_cols, position="_position", size="_size"
    )
    target_size = ceil(
        col("_size")
        / (get_shuffle_partitions(frame.sparkSession) * _BLOCKS_PER_PARTITION)
    )
    block_size = greatest(target_size, lit(before + after + 1))

    def get_block_id(offset: int) -> Column:
        return floor((col("_position") - 1 + offset) / block_size)

    blocks_df = numbered_df.withColumn(
        "_block", explode(sequence(get_block_id(-after), get_block_id(before)))
    )
    return blocks_df.withColumn("_is_copy", col("_block") != get_block_id(0)).drop(
        "_position", "_size"
    )


def with_bounded_window_columns(
    frame: DataFrame,
    order: Sequence[ColumnLike],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    group_cols: Sequence[str] = (),
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that use at most ``before`` preceding rows and ``after`` following rows.

    ``build_columns`` takes the ordered window and returns lags, leads or moving aggregates over it. Non-hot
    groups need one shuffle, as with a plain window; only hot groups are split into overlapping blocks.
    """
    single_block_cols = {"_block": lit(0), "_is_copy": lit(False)}
    if not group_cols:
        blocks_df = _build_overlapping_blocks(frame, order, group_cols, before, after)
    elif (hot_keys_df := hot_keys(frame, group_cols)) is None:
        blocks_df = frame.withColumns(single_block_cols)
    else:
        marked_df = mark_hot_keys(frame, hot_keys_df, group_cols)
        is_hot = col(SALT_COUNT).isNotNull()
        non_hot_df = (
            marked_df.filter(~is_hot).drop(SALT_COUNT).withColumns(single_block_cols)
        )
        hot_df = _build_overlapping_blocks(
            marked_df.filter(is_hot).drop(SALT_COUNT), order, group_cols, before, after
        )
        blocks_df = non_hot_df.unionByName(hot_df)
    window = Window.partitionBy(*as_columns(group_cols), "_block").orderBy(
        *as_columns(order)
    )
    return (
        blocks_df.withColumns(dict(build_columns(window)))
        .filter(~col("_is_copy"))
        .drop(*single_block_cols)
    )
