"""Deduplication of mostly unique data compares only the rows with duplicate keys."""

import pytest

from tallyhouse.operators import duplicates
from tallyhouse.warehouse import staging
from tallyhouse.warehouse.model import PRIMARY_KEYS, PARTITION_DATE, Settings
from tests.support import assert_same_rows, collect_sorted_rows, get_shuffle_row_counts


@pytest.mark.parametrize("entity", ["orders", "order_items"])
def test_staging_shuffles_full_rows_only_for_duplicate_keys(spark, as_if_large, entity):
    raw_df = spark.range(1010, numPartitions=4).selectExpr(
        f"id % 1000 {PRIMARY_KEYS[entity]}",
        "-id amount",
        f"date_add(DATE '2025-01-01', int(id div 1000)) {PARTITION_DATE}",
    )
    deduplicated_df = staging._deduplicate_keep_earliest(raw_df, entity, Settings())
    assert collect_sorted_rows(deduplicated_df) == [(key, -key) for key in range(1000)]
    assert get_shuffle_row_counts(deduplicated_df) == [20]


@pytest.mark.parametrize("words", [1, 1 << 20])
@pytest.mark.parametrize("rows", [0, 200, 340])
def test_bitmap_deduplication_handles_collisions_null_keys_and_exact_duplicates(
    spark, monkeypatch, as_if_large, words, rows
):
    monkeypatch.setattr(duplicates, "_BITMAP_WORDS", words)
    df = spark.range(rows).selectExpr(
        "NULLIF(id % 300, 5) key", "id % 2 day", "IF(id % 3 = 0, NULL, id % 7) value"
    )
    deduplicated_df = duplicates.deduplicate_mostly_unique(df, "key", ["day"])
    assert_same_rows(deduplicated_df, duplicates.deduplicate(df, "key", ["day"]))
