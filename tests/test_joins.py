"""Test that skew-safe joins match plain joins and distribute hot keys across partitions."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators.bucketing import BucketedPair
from tallyhouse.operators.joins import (
    LOOKUP_JOIN_TYPES,
    JOIN_TYPES,
    lookup_join,
    match_join,
)
from tallyhouse.operators.pairs import generate_member_pairs
from tallyhouse.operators.skew import hot_keys
from tallyhouse.operators.steps import lookup_step_below
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.literals import create_literal_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)


def create_keyed_df(spark, value_column: str, keys: list):
    return create_literal_table(
        spark,
        [(key, index) for index, key in enumerate(keys)],
        f"key int, {value_column} int",
    )


@pytest.fixture
def facts(spark):
    """Return a fact table with three hot keys: one matched in the dimension, one unmatched, and null."""
    return create_keyed_df(
        spark, "fact", [0] * 400 + [999] * 200 + [None] * 200 + list(range(300))
    )


@pytest.fixture
def dimension(spark):
    return create_keyed_df(spark, "label", [None, *range(0, 400, 2)])


def test_hot_keys_returns_only_high_frequency_keys(facts, dimension):
    assert collect_sorted_rows(hot_keys(facts, ["key"]), "key") == [
        (None,),
        (0,),
        (999,),
    ]
    assert hot_keys(dimension, ["key"]) is None


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_lookup_join_matches_plain_join(facts, dimension, any_size, how):
    assert_same_rows(
        lookup_join(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


def test_lookup_join_supports_null_safe_equality(facts, dimension, any_size):
    expected_df = facts.join(
        dimension.toDF("other", "label"), col("key").eqNullSafe(col("other"))
    ).drop("other")
    assert_same_rows(
        lookup_join(facts, dimension, "key", nulls_match=True), expected_df
    )


def test_hot_keys_from_another_table_do_not_change_result(
    spark, facts, dimension, as_if_large
):
    unrelated_df = create_keyed_df(spark, "other", [2] * 50)
    assert_same_rows(
        lookup_join(facts, dimension, "key", count_keys_in=unrelated_df),
        facts.join(dimension, "key"),
    )


def test_small_dimension_is_broadcast(facts, dimension):
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(facts, dimension, "key")
    )


@pytest.mark.parametrize(
    ("strategy", "operator"),
    [("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")],
)
def test_lookup_join_uses_requested_strategy(facts, dimension, strategy, operator):
    joined_df = lookup_join(facts, dimension, "key", strategy=strategy)
    assert operator in get_executed_plan(joined_df)
    assert_same_rows(joined_df, facts.join(dimension, "key"))


@pytest.mark.parametrize(("join", "how"), [(lookup_join, "left"), (match_join, "full")])
def test_hot_key_is_distributed_across_partitions(
    facts, dimension, as_if_large, join, how
):
    assert get_largest_partition_share(facts.join(dimension, "key", how)) > 0.35
    assert get_largest_partition_share(join(facts, dimension, "key", how)) < 0.22


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_match_join_with_skew_on_both_sides_matches_plain_join(
    spark, facts, as_if_large, how
):
    right_df = create_keyed_df(
        spark,
        "other",
        [0] * 40 + [7] * 200 + [888] * 200 + [None] * 50 + list(range(250, 350)),
    )
    assert_same_rows(
        match_join(facts, right_df, "key", how), facts.join(right_df, "key", how)
    )


def test_lookup_join_rejects_unsupported_join_type(facts, dimension):
    with pytest.raises(ValueError, match="Unknown join form"):
        lookup_join(facts, dimension, "key", "full")


def test_bucketed_join_avoids_shuffle_and_bucket_skew(
    spark, facts, dimension, as_if_large
):
    tables = BucketedPair(Database.open(spark), "facts", "labels", "key")
    tables.store(facts, dimension)
    for how in LOOKUP_JOIN_TYPES:
        assert_same_rows(tables.join(["label"], how), facts.join(dimension, "key", how))
    assert "Exchange hashpartitioning" not in get_executed_plan(tables.join(["label"]))
    assert (
        get_physical_plan(tables.join(["label"]).groupBy("label").count()).count(
            "Bucketed: true"
        )
        == 2
    )
    assert tables.database.read("facts").filter("NOT has_hot_key").count() == 299


@pytest.mark.parametrize("block_size", [4, 1000])
def test_generates_each_member_pair_once(spark, any_size, block_size):
    groups = {
        "large": [*range(30), 3, 3],
        "pair": [5, 1],
        "alone": [9, 9],
        "with null": [None, 1, 2],
    }
    rows = [(name, member) for name, members in groups.items() for member in members]
    pairs_df = generate_member_pairs(
        create_literal_table(spark, rows, "name string, member int"),
        "name",
        "member",
        block_size,
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (name, *pair)
        for name, members in groups.items()
        for pair in combinations(sorted(set(members) - {None}), 2)
    )


def test_large_group_pairs_are_distributed_across_partitions(spark, as_if_large):
    members_df = spark.range(400).withColumn("name", lit("all"))
    assert (
        get_largest_partition_share(
            generate_member_pairs(members_df, "name", "id", block_size=20)
        )
        < 0.15
    )


@pytest.mark.parametrize("steps", [0, 1, 8, 37])
def test_step_lookup_returns_highest_threshold_strictly_below_value(
    spark, any_size, steps
):
    thresholds = random.Random(steps).sample(range(50), steps)
    values = [None, *range(-1, 52), 7, 7]
    result_df = lookup_step_below(
        create_literal_table(spark, enumerate(values), "row int, value int"),
        "value",
        create_literal_table(
            spark,
            [(threshold, f"step {threshold}") for threshold in thresholds],
            "threshold int, name string",
        ),
        "threshold",
    )
    expected_thresholds = [
        max(
            (threshold for threshold in thresholds if threshold < (value or 0)),
            default=None,
        )
        for value in values
    ]
    assert collect_sorted_rows(result_df, "row", "threshold", "name") == [
        (row_id, threshold, None if threshold is None else f"step {threshold}")
        for row_id, threshold in enumerate(expected_thresholds)
    ]
