"""Generate pairs of members within each group, for reports that output the pairs themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tallyhouse.functions.columns import Names, as_names
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import get_shuffle_partitions

_TILE_TASKS_PER_PARTITION = 4


def generate_member_pairs(
    frame: DataFrame, group_cols: Names, member_col: str, block_size: int = 512
) -> DataFrame:
    """Return one row per unordered pair of distinct members in each group, as ``low`` and ``high``.

    All n * (n - 1) / 2 pairs are generated for a group of n members. Groups larger than ``block_size`` are
    hashed into blocks of roughly that size, and each pair of blocks (a tile) is processed independently. This
    distributes even the largest group across all tasks and keeps array sizes bounded.
    """
    group_cols = as_names(group_cols)
    members_df = frame.select(*group_cols, member_col).dropna()
    block_counts_df = members_df.groupBy(group_cols).agg(
        ceil(count("*") / block_size).alias("_blocks")
    )
    large_groups_df = materialize(block_counts_df.filter(col("_blocks") > 1))

    blocks_df = (
        lookup_join(members_df, large_groups_df, group_cols, "left")
        .fillna({"_blocks": 1})
        .groupBy(
            *group_cols,
            "_blocks",
            pmod(xxhash64(member_col), col("_blocks")).alias("_block"),
        )
        .agg(sort_array(collect_set(member_col)).alias("_members"))
    )
    following_members = F.slice("_members", col("_index") + 2, size("_members"))
    intra_block_pairs_df = blocks_df.select(
        "*", posexplode("_members").alias("_index", "low")
    ).select(*group_cols, "low", explode(following_members).alias("high"))
    if large_groups_df.isEmpty():
        return intra_block_pairs_df

    block_id = col("_block")
    last_block_id = col("_blocks") - 1
    left_blocks_df = blocks_df.filter(block_id < last_block_id).select(
        *group_cols,
        block_id.alias("_row"),
        explode(sequence(block_id + 1, last_block_id)).alias("_column"),
        "_members",
    )
    right_blocks_df = blocks_df.filter(block_id > 0).select(
        *group_cols,
        explode(sequence(lit(0), block_id - 1)).alias("_row"),
        block_id.alias("_column"),
        col("_members").alias("_partners"),
    )
    # Tiles are small in bytes but explode into many pairs, so set a partition count that AQE will not coalesce.
    tile_keys = [*group_cols, "_row", "_column"]
    cross_block_pairs_df = (
        left_blocks_df.join(right_blocks_df, tile_keys)
        .repartition(
            get_shuffle_partitions(frame.sparkSession) * _TILE_TASKS_PER_PARTITION,
            *tile_keys,
        )
        .select(*group_cols, explode("_members").alias("_one"), "_partners")
        .select(*group_cols, "_one", explode("_partners").alias("_other"))
        .select(
            *group_cols,
            least("_one", "_other").alias("low"),
            greatest("_one", "_other").alias("high"),
        )
    )
    return intra_block_pairs_df.unionByName(cross_block_pairs_df)
