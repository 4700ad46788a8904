"""Detect data skew: hot keys that have too many rows for a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, pmod, xxhash64

from tallyhouse.functions.columns import as_column, as_columns
from tallyhouse.plans.sizing import get_shuffle_partitions
from tallyhouse.sources.literals import collect_to_literal_table

SALT_COUNT = "_pieces"

# A key is hot above 1/2 of the average rows per shuffle partition. Its salt buckets each target 1/8 of that average.
_HOT_KEY_PARTITION_FRACTION = 1 / 2
_SALT_PARTITION_FRACTION = 1 / 8
_SLOTS_PER_PARTITION = 16


def hot_keys(
    frame: DataFrame, keys: Sequence[str], counts: Mapping[str, Column] | None = None
) -> DataFrame | None:
    """Return the hot keys with the number of salt buckets for each, or None if there are no hot keys.

    Counts are exact, so the number of hot keys stays below twice the shuffle partition count regardless of
    data size. ``counts`` maps output names to aggregates to convert into salt counts; the default counts all rows.

    Counting every key would cost as much as the subsequent join, so rows are first counted in a fixed number
    of hash slots, and then by key only within the slots large enough to contain a hot key.
    """
    counts, keys = counts or {SALT_COUNT: F.count("*")}, as_columns(keys)
    num_partitions = get_shuffle_partitions(frame.sparkSession)
    hash_slot = pmod(xxhash64(*keys), lit(num_partitions * _SLOTS_PER_PARTITION))
    slot_counts = dict(frame.groupBy(hash_slot).count().collect())
    avg_partition_rows = sum(slot_counts.values()) / num_partitions
    hot_key_threshold = max(avg_partition_rows * _HOT_KEY_PARTITION_FRACTION, 1)
    rows_per_salt = max(avg_partition_rows * _SALT_PARTITION_FRACTION, 1)

    candidate_slots = [
        slot_id
        for slot_id, row_count in slot_counts.items()
        if row_count > hot_key_threshold
    ]
    if not candidate_slots:
        return None
    hot_keys_df = collect_to_literal_table(
        frame.filter(hash_slot.isin(candidate_slots))
        .groupBy(keys)
        .agg(
            F.count("*").alias("_rows"),
            *[
                ceil(count / rows_per_salt).alias(name)
                for name, count in counts.items()
            ],
        )
        .filter(col("_rows") > hot_key_threshold)
        .drop("_rows")
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


@dataclass(frozen=True)
class HotKeyStats:
    """Hot key statistics for one table, computed lazily and cached for reuse across joins."""

    table: DataFrame
    _found: dict[tuple[str, ...], DataFrame | None] = field(default_factory=dict)

    @cached_property
    def rows(self) -> int:
        return self.table.count()

    def hot_keys(self, keys: Sequence[str]) -> DataFrame | None:
        if tuple(keys) not in self._found:
            self._found[tuple(keys)] = hot_keys(self.table, keys)
        return self._found[tuple(keys)]


def mark_hot_keys(
    frame: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt counts from ``hot_keys`` to each row. They are null for keys that are not hot."""
    key_aliases = {key: f"_hot_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        as_column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return frame.join(
        broadcast(hot_keys_df.withColumnsRenamed(key_aliases)), join_conditions, "left"
    ).drop(*key_aliases.values())
