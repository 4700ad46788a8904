"""Tests for the deduplication, hierarchy and reshaping operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators.duplicates import deduplicate, count_duplicates
from tallyhouse.operators.hierarchy import count_descendants, build_root_paths
from tallyhouse.operators.reshape import (
    cube_levels,
    flatten,
    pivot_table,
    rollup_levels,
    union_by_name,
    compute_subtotals,
)
from tallyhouse.session import settings
from tallyhouse.sources.literals import create_literal_table
from tests.support import collect_sorted_rows


@pytest.fixture
def versions(spark):
    rows = [
        ("a", 2, "late"),
        ("a", 1, "y"),
        ("a", 1, "x"),
        (None, 1, "n"),
        (None, 2, "n"),
        ("b", 1, None),
    ]
    return create_literal_table(
        spark, [*rows, rows[0]], "key string, day int, note string"
    )


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        ("first", [(None, 1, "n"), ("a", 1, "x"), ("b", 1, None)]),
        ("last", [(None, 2, "n"), ("a", 2, "late"), ("b", 1, None)]),
        ("none", [("b", 1, None)]),
    ],
)
@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplicate_is_independent_of_partitioning(
    versions, keep, expected, partitions
):
    assert (
        collect_sorted_rows(
            deduplicate(versions.repartition(partitions), "key", ["day"], keep)
        )
        == expected
    )


def test_deduplicate_uses_all_columns_by_default(versions):
    assert deduplicate(versions).count() == 6
    assert deduplicate(versions, keep="none").count() == 5
    assert collect_sorted_rows(count_duplicates(versions, "key")) == [(4,)]


def test_traverses_deep_hierarchy_and_excludes_cycles_and_orphans(spark, any_size):
    chain_edges = [
        (node_id, node_id - 1 if node_id else None) for node_id in range(140)
    ]
    unreachable_edges = [
        (500, 501),
        (501, 500),
        (502, 501),
        (600, 600),
        (700, 999),
        (701, 700),
    ]
    fan_out_edges = [(1000 + offset, 1) for offset in range(100)]
    paths_df = build_root_paths(
        create_literal_table(
            spark, chain_edges + unreachable_edges + fan_out_edges, "id int, parent int"
        ),
        "id",
        "parent",
        "id",
    )
    assert dict(collect_sorted_rows(paths_df)) == {
        **{node_id: list(range(node_id + 1)) for node_id, _ in chain_edges},
        **{node_id: [0, 1, node_id] for node_id, _ in fan_out_edges},
    }
    counts = dict(collect_sorted_rows(count_descendants(paths_df, "id")))
    assert (counts[0], counts[1], counts[2], counts[139], counts[1000]) == (
        239,
        238,
        137,
        0,
        0,
    )


def test_hierarchy_without_root_returns_no_paths(spark):
    assert build_root_paths(
        create_literal_table(spark, [(1, 2), (2, 1)], "id int, parent int"),
        "id",
        "parent",
        "id",
    ).isEmpty()


@pytest.fixture
def sales(spark):
    rows = [("UK", "Books", 1), ("UK", "books", 2), ("UK", None, 4), (None, "Books", 8)]
    return create_literal_table(
        spark, rows, "country string, category string, amount int"
    )


def test_rollup_distinguishes_null_keys_from_subtotals(sales):
    totals_df = compute_subtotals(
        sales, rollup_levels(["country", "category"]), {"amount": F.sum("amount")}
    )
    assert collect_sorted_rows(totals_df.filter("category IS NULL")) == [
        ("country", None, None, 8),
        ("country", "UK", None, 7),
        ("country+category", "UK", None, 4),
        ("total", None, None, 15),
    ]


def test_supports_cube_and_explicit_grouping_sets(sales):
    assert cube_levels(["a", "b"]) == [("a", "b"), ("a",), ("b",), ()]
    totals_df = compute_subtotals(
        sales, [["country"], ["category"]], {"rows": count("*")}
    )
    assert collect_sorted_rows(totals_df.groupBy("grouped_by").sum("rows")) == [
        ("category", 4),
        ("country", 4),
    ]


def test_pivot_infers_case_sensitive_values(sales):
    pivoted_df = pivot_table(
        sales, ["country"], "category", {"amount": F.sum("amount")}
    )
    assert pivoted_df.columns == ["country", "Books", "books"]
    assert collect_sorted_rows(pivoted_df) == [(None, 8, 0), ("UK", 1, 2)]


def test_pivot_raises_when_max_values_exceeded(spark, sales):
    with settings(spark, {"spark.sql.pivotMaxValues": "1"}), pytest.raises(
        ValueError, match="more than 1 values"
    ):
        pivot_table(sales, ["country"], "category", {"amount": F.sum("amount")})


def test_union_aligns_columns_by_name(spark):
    dfs = [
        create_literal_table(spark, [(1, "x")], "a int, b string"),
        create_literal_table(spark, [("y", 2)], "b string, c int"),
    ]
    assert collect_sorted_rows(union_by_name(dfs)) == [(None, "y", 2), (1, "x", None)]


def test_flattens_nested_structs_recursively(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('name', 'Ada', 'home', named_struct('city.name', 'Hue')) AS who"
    )
    assert flatten(nested_df).first().asDict() == {
        "id": 1,
        "who_name": "Ada",
        "who_home_city.name": "Hue",
    }
    assert flatten(nested_df, separator=None).columns == ["id", "name", "city.name"]
