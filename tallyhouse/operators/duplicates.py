"""Remove, flag and count duplicate keys. Null keys are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_first,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import (
    ColumnLike,
    Names,
    as_column,
    as_columns,
    as_names,
)
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import get_top_k_per_group
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import fits_broadcast, hash_repartition_bounded

# Maximum number of 64-bit words in the duplicate key bitmap, regardless of table size.
_BITMAP_WORDS = 1 << 20


def deduplicate_by_key(
    frame: DataFrame, keys: Names, order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key. For a hot key, each input partition shuffles only its local first row."""
    return get_top_k_per_group(frame, as_names(keys), order, 1, "_copy").drop("_copy")


def deduplicate(
    frame: DataFrame,
    keys: Names | None = None,
    order: Sequence[str] = (),
    keep: str = "first",
) -> DataFrame:
    """Deduplicate on ``keys`` (default: all columns), keeping the ``first``, ``last`` or ``none`` of the duplicates.

    Rows are sorted by the ``order`` columns and then by the remaining columns, nulls last, so the result is
    deterministic regardless of input partitioning.
    """
    if keep not in ("first", "last", "none"):
        raise ValueError(f"keep must be 'first', 'last' or 'none', not {keep!r}.")
    keys = frame.columns if keys is None else as_names(keys)
    non_key_cols = [
        name for name in dict.fromkeys([*order, *frame.columns]) if name not in keys
    ]
    if keep == "none":
        value_aggs = [any_value(as_column(name)).alias(name) for name in non_key_cols]
        grouped_df = frame.groupBy(as_columns(keys)).agg(
            count("*").alias("_copies"), *value_aggs
        )
        return grouped_df.filter(col("_copies") == 1).select(as_columns(frame.columns))
    if not non_key_cols:
        return frame.distinct()
    direction = asc_nulls_last if keep == "first" else desc_nulls_first
    return deduplicate_by_key(
        frame, keys, [direction(as_column(name)) for name in non_key_cols]
    )


def deduplicate_mostly_unique(
    frame: DataFrame, keys: Names, order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key like ``deduplicate``, optimized for a materialized table with few duplicates.

    Only the key columns are shuffled to find duplicate keys, whose hashes are recorded in a bitmap. A row whose bit
    is unset has a unique key, so it is neither sorted nor shuffled. All other rows go through full deduplication,
    so a false positive from a hash collision adds work but never drops a row.
    """
    if fits_broadcast(frame):
        return deduplicate(frame, keys, order)
    keys = as_names(keys)
    key_hash = xxhash64(*as_columns(keys))
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap_df = materialize(
        hash_repartition_bounded(frame.select(as_columns(keys)), frame.count(), *keys)
        .groupBy(as_columns(keys))
        .agg(count("*").alias("_copies"))
        .filter(col("_copies") > 1)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    unique_df, candidates_df = (
        frame.join(broadcast(bitmap_df), is_bit_set, how) for how in ("anti", "semi")
    )
    return unique_df.unionByName(deduplicate(candidates_df, keys, order))


def count_duplicates(frame: DataFrame, keys: Names) -> DataFrame:
    """Return a single row with ``surplus``, the number of duplicate rows excluding the first of each key."""
    counts_df = frame.groupBy(as_columns(as_names(keys))).agg(
        count("*").alias("_copies")
    )
    return counts_df.agg(sum_or_zero(col("_copies") - 1).alias("surplus"))


def flag_duplicates(
    frame: DataFrame, keys: Names, order: Sequence[str], id_col: str
) -> DataFrame:
    """Return duplicate flags for each input row, along with its unique ``id_col`` and its keys.

    ``copies`` and ``is_duplicate`` describe the row's key. ``keep_first`` and ``keep_last`` mark the first and last
    row per key, sorted by ``order`` and then ``id_col``. ``exact_copy`` is true if an earlier row matches on
    every column except those sort columns.
    """
    keys, sort_cols = as_names(keys), [*order, id_col]
    sort_key = struct(*as_columns(sort_cols))
    projected_df = frame.select(as_columns([*keys, *sort_cols]))
    duplicate_keys_df = (
        projected_df.groupBy(as_columns(keys))
        .agg(
            count("*").alias("copies"),
            F.min(sort_key)[id_col].alias("_first"),
            F.max(sort_key)[id_col].alias("_last"),
        )
        .filter(col("copies") > 1)
    )
    content_cols = [name for name in frame.columns if name not in sort_cols]
    originals_df = deduplicate_by_key(frame, content_cols, sort_cols).select(
        id_col, lit(True).alias("_original")
    )

    flagged_df = lookup_join(
        projected_df.drop(*order), duplicate_keys_df, keys, "left", nulls_match=True
    )
    return flagged_df.join(originals_df, id_col, "left").select(
        *as_columns([id_col, *keys]),
        coalesce("copies", lit(1)).alias("copies"),
        col("copies").isNotNull().alias("is_duplicate"),
        (coalesce("_first", id_col) == col(id_col)).alias("keep_first"),
        (coalesce("_last", id_col) == col(id_col)).alias("keep_last"),
        col("_original").isNull().alias("exact_copy"),
    )
