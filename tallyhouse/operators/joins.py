"""Skew-resistant equi-joins that distribute the rows of a hot key across tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and never splits
a full outer join. These operators salt hot keys explicitly, so they also work after an aggregation or a window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import (
    ColumnLike,
    Names,
    all_not_null,
    as_columns,
    as_names,
)
from tallyhouse.operators.skew import SALT_COUNT, HotKeyStats, hot_keys, mark_hot_keys
from tallyhouse.plans.sizing import fits_broadcast, hash_repartition_bounded

LOOKUP_JOIN_TYPES = ("inner", "left", "semi", "anti")
JOIN_TYPES = (*LOOKUP_JOIN_TYPES, "right", "full")
SHUFFLE_STRATEGIES = ("merge", "shuffle_hash")

_JOIN_KEY = "_key"
_LEFT_SALT = "_left_piece"
_RIGHT_SALT = "_right_piece"


def _validate_join_option(
    option_name: str, value: str, choices: tuple[str, ...]
) -> None:
    if value not in choices:
        raise ValueError(
            f"Unknown join {option_name} {value!r}; choose from {', '.join(choices)}."
        )


def _hash_salt(
    frame: DataFrame, salt_count_col: str, spread_by: ColumnLike | None = None
) -> Column:
    """Compute a salt for each row. It is hash-based rather than random, so task retries are deterministic."""
    hashable_cols = [
        name for name, data_type in frame.dtypes if "map<" not in data_type
    ]
    row_hash = xxhash64(
        *as_columns(hashable_cols if spread_by is None else [spread_by])
    )
    return coalesce(pmod(row_hash, col(salt_count_col)), lit(0))


def _explode_salts(salt_count: Column) -> Column:
    """Replicate the row once per salt value."""
    return explode(sequence(lit(0), greatest(salt_count, lit(1)) - 1))


def _bounded_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    max_fact_rows: int,
) -> DataFrame:
    """Join with a partition count scaled to ``max_fact_rows`` to bound task size. Each side is shuffled once."""
    facts, dimension = (
        hash_repartition_bounded(df, max_fact_rows, *keys) for df in (facts, dimension)
    )
    if how == "semi":
        # Spark would push a semi join below the repartition, shuffling the facts twice.
        return facts.join(dimension.select(as_columns(keys)).distinct(), keys)
    return facts.join(dimension, keys, how)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Names,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    spread_by: ColumnLike | None = None,
    count_keys_in: DataFrame | HotKeyStats | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join facts with many rows per key to a dimension with at most a few rows per key.

    If either side is under the broadcast threshold, this is a plain join. Otherwise the hot keys in the facts
    are salted and only their dimension rows are replicated.

    ``spread_by`` is the column hashed to compute the salt, such as an ID. It defaults to all hashable columns.
    ``count_keys_in`` is a DataFrame with the same hot keys that is cheaper to scan than the facts, or its
    ``HotKeyStats``. The stats also bound the fact row count, which sizes the tasks of any shuffle join but ``anti``.
    ``strategy`` forces a sort-merge join (``merge``) or a shuffle hash join (``shuffle_hash``).
    """
    _validate_join_option("form", how, LOOKUP_JOIN_TYPES)
    keys = as_names(keys)
    hot_keys_df = None
    needs_shuffle = strategy or not (fits_broadcast(dimension) or fits_broadcast(facts))
    if needs_shuffle:
        key_source = facts if count_keys_in is None else count_keys_in
        hot_keys_df = (
            key_source.hot_keys(keys)
            if isinstance(key_source, HotKeyStats)
            else hot_keys(key_source, keys)
        )

    helper_cols = []
    if hot_keys_df is not None:
        facts = mark_hot_keys(facts, hot_keys_df, keys).withColumn(
            SALT_COUNT, _hash_salt(facts, SALT_COUNT, spread_by)
        )
        dimension = mark_hot_keys(dimension, hot_keys_df, keys).withColumn(
            SALT_COUNT, _explode_salts(col(SALT_COUNT))
        )
        helper_cols.append(SALT_COUNT)
    if nulls_match:
        # Struct equality treats null fields as equal, which makes the join null-safe.
        key_struct = struct(*as_columns(keys))
        facts = facts.withColumn(_JOIN_KEY, key_struct)
        dimension = dimension.withColumn(_JOIN_KEY, key_struct).drop(*keys)
        keys = []
        helper_cols.append(_JOIN_KEY)
    if strategy:
        _validate_join_option("strategy", strategy, SHUFFLE_STRATEGIES)
        dimension = dimension.hint(strategy)
    if needs_shuffle and isinstance(count_keys_in, HotKeyStats) and how != "anti":
        return _bounded_join(
            facts, dimension, [*keys, *helper_cols], how, count_keys_in.rows
        ).drop(*helper_cols)
    return facts.join(dimension, [*keys, *helper_cols], how).drop(*helper_cols)


def match_join(
    left: DataFrame, right: DataFrame, keys: Names, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-many join of any type, handling skew on both sides. Null keys never match.

    Hot keys are salted in two dimensions: each row gets one salt for its own side and is replicated across the
    other side's salts, so every pair of rows matches on exactly one salt combination.
    """
    _validate_join_option("form", how, JOIN_TYPES)
    keys = as_names(keys)
    if how in ("semi", "anti"):
        return lookup_join(left, right.select(as_columns(keys)).distinct(), keys, how)

    left = left.withColumn("_in_left", lit(True))
    right = right.withColumn("_in_right", lit(True))
    all_keys_df = left.select(*as_columns(keys), "_in_left").unionByName(
        right.select(*as_columns(keys), "_in_right"), allowMissingColumns=True
    )
    hot_keys_df = hot_keys(
        all_keys_df,
        keys,
        {_LEFT_SALT: count("_in_left"), _RIGHT_SALT: count("_in_right")},
    )
    if hot_keys_df is None:
        return left.join(right, keys, how).drop("_in_left", "_in_right")

    keys_not_null = all_not_null(keys)

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str, has_match_col: str
    ) -> DataFrame:
        return (
            mark_hot_keys(df, hot_keys_df, keys)
            .withColumn(has_match_col, keys_not_null & (col(other_salt_col) > 0))
            .withColumn(salt_col, _hash_salt(df, salt_col))
            .withColumn(
                other_salt_col, _explode_salts(when(keys_not_null, col(other_salt_col)))
            )
        )

    joined_df = salt_and_replicate(
        left, _LEFT_SALT, _RIGHT_SALT, "_left_has_partner"
    ).join(
        salt_and_replicate(right, _RIGHT_SALT, _LEFT_SALT, "_right_has_partner"),
        [*keys, _LEFT_SALT, _RIGHT_SALT],
        how,
    )
    # Drop spurious outer join rows: unmatched replicas whose key matches under another salt combination.
    is_matched = col("_in_left").isNotNull() & col("_in_right").isNotNull()
    key_has_match = coalesce("_left_has_partner", "_right_has_partner", lit(False))
    return joined_df.filter(is_matched | ~key_has_match).drop(
        _LEFT_SALT,
        _RIGHT_SALT,
        "_in_left",
        "_in_right",
        "_left_has_partner",
        "_right_has_partner",
    )
