"""Cut a corpus into equal shards that each have the corpus's mixture of sources. Only built-in functions run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.columns import as_column
from tallyhouse.llm.numbering import add_group_positions, seeded_fraction
from tallyhouse.llm.rows import pack_columns, unpack_columns
from tallyhouse.plans.scratch import materialize


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, both from 0, by proportional stratified interleaving.

    The rows of each source are shuffled by the seed and ranked. All rows are then sorted by their rank as a fraction
    of their source's size, which spreads every source evenly along the order, and the order is cut into shards.
    Shards differ by at most one row, and any stretch of slots has the mixture of the whole.

    Every row gets a slot of its own, also a repeated one or one with a null id. Null is a source like any other.
    With fewer rows than shards, some shards are empty; an empty table gives no rows. Columns named like the results
    are replaced. All columns are shuffled twice, so pass only those that the result needs.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = materialize(
        documents.select(
            pack_columns(documents.columns),
            as_column(id_column).alias("id"),
            as_column(source_column).alias("source"),
        )
    )
    ranked = add_group_positions(
        rows, col("source"), seeded_fraction(seed, "id"), ["id"]
    )

    # Each source starts at a phase of its own, or all sources of one row would meet in the middle of the order.
    fractional_rank = (col("position") + seeded_fraction(seed, "source")) / col(
        "group_rows"
    )
    spread = materialize(
        ranked.withColumn("fractional_rank", fractional_rank).drop(
            "position", "group_rows"
        )
    )
    ordered = add_group_positions(
        spread, lit(0), col("fractional_rank"), ["source", "id"]
    )

    cut = ordered.withColumn("shard", expr(f"position * {shards} div group_rows"))
    shard_start = expr(f"(shard * group_rows + {shards - 1}) div {shards}")
    return unpack_columns(
        cut, {"shard": col("shard").cast("int"), "slot": col("position") - shard_start}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store the result of ``assign_shards`` in a new folder, with one subfolder per shard.

    Many tasks write one shard. Its files, taken in the order of their names, hold its rows in slot order.
    """
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.parquet(path, "error", ["shard"])
