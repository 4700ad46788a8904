"""Assign row numbers within groups of any size, ordered by a key uniformly distributed between 0 and 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.plans.sizing import get_shuffle_partitions

_FRACTION_BITS = 53
# Buckets are hash-partitioned, so each partition needs many of them to avoid skew.
_BUCKETS_PER_PARTITION = 16


def seeded_fraction(seed: int, *columns: ColumnLike) -> Column:
    """Return a pseudorandom value in [0, 1). It is hash-based, so it is deterministic across task retries."""
    return shiftrightunsigned(
        xxhash64(lit(seed), *columns), 64 - _FRACTION_BITS
    ) / float(2**_FRACTION_BITS)


def add_group_positions(
    df: DataFrame, group: Column, fraction: Column, tiebreakers: Sequence[ColumnLike]
) -> DataFrame:
    """Add the group size ``group_rows`` and a zero-based ``position``, ordered by ``fraction`` then ``tiebreakers``.

    The fraction splits each group into equal-width buckets without sampling. Each bucket is numbered independently and
    offset by the row count of the preceding buckets, so no task processes a whole group. The input is read twice.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession) * _BUCKETS_PER_PARTITION
    # Wrap the group key in a struct to make the join null-safe, so null is treated like any other group.
    bucketed = df.drop("position", "group_rows").withColumns(
        {
            "_group": struct(group.alias("value")),
            "_fraction": fraction,
            "_band": floor(fraction * num_buckets),
        }
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        bucketed.groupBy("_group", "_band")
        .count()
        .select(
            "_group",
            "_band",
            (F.sum("count").over(group_window.orderBy("_band")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    row_in_bucket = row_number().over(
        Window.partitionBy("_group", "_band").orderBy("_fraction", *tiebreakers)
    )
    numbered = bucketed.join(offsets, ["_group", "_band"]).withColumn(
        "position", col("_before") + row_in_bucket - 1
    )
    return numbered.drop("_group", "_fraction", "_band", "_before")
