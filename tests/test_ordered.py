"""Range-bucketed operators match native window functions without processing a whole group in one task."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    lag,
    last,
    lead,
    lit,
    ntile,
    rank,
    row_number,
)

from tallyhouse.operators.ordered import (
    fill_nulls_in_order,
    number_rows,
    with_bounded_window_columns,
    with_running_sums,
)
from tallyhouse.operators.ranking import (
    get_top_k_per_group_with_ties,
    paginate,
    get_top_k_per_group,
    compute_rank_statistics,
    with_ntile,
    with_ntiles,
)
from tallyhouse.operators.statistics import compute_exact_quantiles, compute_mode
from tallyhouse.session import settings
from tallyhouse.sources.literals import create_literal_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_largest_partition_share,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPINGS = pytest.mark.parametrize(
    "groups", [[], ["team"]], ids=["whole table", "per group"]
)


@pytest.fixture
def scores(spark):
    """Skewed data with half the rows in one team, frequent ties, and a run of null scores longer than a range bucket."""
    rng = random.Random(5)
    teams = ["hot"] * 12 + [None] * 2 + list("abcdefghij")
    rows = [
        (
            row_id,
            rng.choice(teams),
            None if 100 < row_id < 320 or rng.random() < 0.3 else rng.randrange(20),
        )
        for row_id in range(600)
    ]
    return create_literal_table(
        spark, rng.sample(rows, len(rows)), "id int, team string, score int"
    )


def order():
    return [desc_nulls_last("score"), col("id")]


@GROUPINGS
def test_row_numbers_match_native_window(scores, groups):
    group_window = Window.partitionBy(*groups)
    expected_columns = {
        "position": row_number().over(group_window.orderBy(*order())),
        "group_size": count("*").over(group_window),
    }
    assert_same_rows(
        number_rows(scores, order(), groups), scores.withColumns(expected_columns)
    )


@GROUPINGS
@pytest.mark.parametrize("tiles", [1, 7, 40])
def test_ntile_matches_native_window(scores, groups, tiles):
    expected_tile = ntile(tiles).over(Window.partitionBy(*groups).orderBy(*order()))
    assert_same_rows(
        with_ntile(scores, "tile", order(), tiles, groups),
        scores.withColumn("tile", expected_tile),
    )


@GROUPINGS
def test_running_sums_match_native_window(scores, groups):
    score_sum = F.sum(coalesce("score", lit(0)))
    window = Window.partitionBy(*groups)
    expected_df = scores.withColumns(
        {
            "points": score_sum.over(window.orderBy("id")),
            "points_total": score_sum.over(window),
        }
    )
    assert_same_rows(
        with_running_sums(scores, ["id"], {"points": "score"}, groups), expected_df
    )


@GROUPINGS
def test_forward_and_backward_fill_span_all_null_buckets(scores, groups):
    last_score = last("score", ignorenulls=True)
    window = Window.partitionBy(*groups)
    expected_columns = {
        "before": last_score.over(window.orderBy("id")),
        "after": last_score.over(window.orderBy(desc("id"))),
    }
    filled_df = fill_nulls_in_order(
        scores, ["id"], groups, forward={"before": "score"}, backward={"after": "score"}
    )
    assert_same_rows(filled_df, scores.withColumns(expected_columns))


@GROUPINGS
@pytest.mark.parametrize(("before", "after"), [(1, 0), (2, 3), (150, 0)])
def test_bounded_window_columns_match_native_window(scores, groups, before, after):
    def build_columns(window):
        return {
            "earlier": lag("id", before).over(window),
            "later": lead("id", after).over(window),
            "moving": F.sum("score").over(window.rowsBetween(-before, after)),
        }

    expected_df = scores.withColumns(
        build_columns(Window.partitionBy(*groups).orderBy("id"))
    )
    assert_same_rows(
        with_bounded_window_columns(
            scores, ["id"], build_columns, groups, before=before, after=after
        ),
        expected_df,
    )


def test_single_group_is_distributed_across_partitions(spark):
    df = spark.range(4000).withColumn("team", (col("id") < 0).cast("string"))
    summed_df = with_running_sums(df, ["id"], {"sum": "id"}, ["team"])
    lagged_df = with_bounded_window_columns(
        df, ["id"], lambda window: {"lag": lag("id").over(window)}, ["team"], before=1
    )
    for result_df in (summed_df, lagged_df, number_rows(df, ["id"], ["team"])):
        assert get_largest_partition_share(result_df) < 0.2


def test_rank_statistics_match_rank_and_dense_rank(scores):
    score_window = Window.partitionBy("team").orderBy("score")
    expected_df = scores.dropna(subset="score").select(
        "team",
        "score",
        rank().over(score_window) - 1,
        dense_rank().over(score_window) - 1,
    )
    actual_df = compute_rank_statistics(scores, "score", ["team"])
    assert collect_sorted_rows(
        actual_df, "team", "score", "rows_below", "values_below"
    ) == collect_sorted_rows(expected_df.distinct())


@pytest.mark.parametrize(
    "values", [[7.0], [1.0, 2.0], [3.0] * 40 + [float(n * n) for n in range(61)]]
)
def test_exact_quantiles_match_numpy(spark, values):
    probabilities = {"lowest": 0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "highest": 1}
    df = create_literal_table(
        spark, [(value,) for value in [*values, None]], "value double"
    )
    quantiles = compute_exact_quantiles(df, "value", probabilities).first()
    assert list(quantiles) == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


@pytest.mark.parametrize("rows", [0, 3, 598])
def test_ntiles_from_cut_points_match_native_ntile(scores, rows):
    subset_df = scores.filter(col("id") < rows)
    orderings = {"best": [-col("score"), "id"], "named": ["team", "id"]}
    expected_df = subset_df.withColumns(
        {name: ntile(5).over(Window.orderBy(*keys)) for name, keys in orderings.items()}
    )
    assert_same_rows(with_ntiles(subset_df, orderings, 5), expected_df)


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_literal_table(
        spark,
        [(value,) for value in [None, None, None, "b", "b", "a", "a", "c"]],
        "value string",
    )
    assert collect_sorted_rows(compute_mode(df, "value")) == [("a", 2)]


def test_pagination_preserves_global_row_numbers(spark):
    assert collect_sorted_rows(
        paginate(spark.range(5), [desc("id")], skip=3, size=10)
    ) == [(4, 1), (5, 0)]


def test_deep_pagination_avoids_single_task_take_ordered(spark):
    page_df = paginate(spark.range(5000), [desc("id")], skip=4000, size=2)
    assert collect_sorted_rows(page_df) == [(4001, 999), (4002, 998)]
    assert "TakeOrdered" not in get_executed_plan(page_df)


def test_top_k_applies_partial_limit_before_shuffle(scores):
    plan = get_executed_plan(
        get_top_k_per_group(scores.repartition(4), ["team"], order(), 2)
    )
    assert "Partial" in plan.partition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("k", [1, 30, 1001])
def test_top_k_with_ties_matches_native_rank(scores, k):
    ranked_df = scores.withColumn(
        "rank", rank().over(Window.partitionBy("team").orderBy(desc("score")))
    )
    assert_same_rows(
        get_top_k_per_group_with_ties(scores, ["team"], "score", k),
        ranked_df.filter(col("rank") <= k),
    )


def test_top_k_keeps_and_distributes_many_ties_at_cutoff(spark):
    tied_df = spark.range(9000).selectExpr(
        "id", "'all' AS team", "if(id < 1000, 1 + id, -(id div 8000)) AS score"
    )
    top_k_df = get_top_k_per_group_with_ties(tied_df, ["team"], "score", 1001)
    assert (top_k_df.count(), top_k_df.filter("rank = 1001").count()) == (8000, 7000)
    assert get_largest_partition_share(top_k_df) < 0.35


def test_top_k_is_correct_above_window_group_limit_threshold(spark, scores):
    expected = get_top_k_per_group(scores, ["team"], order(), 30).toArrow()
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert_same_rows(get_top_k_per_group(scores, ["team"], order(), 30), expected)
