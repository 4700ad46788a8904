import math
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.top_k import SortedLists, quantise, top_k_search
from tallyhouse.sources.literals import create_literal_table
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, get_sample_dir

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_job_matches_brute_force(spark):
    embeddings = read_sample_rows("embeddings", "sf0.1")
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert (
        collect_sorted_rows(jobs.nearest_embeddings(spark, get_sample_dir("sf0.1")))
        == expected
    )


@pytest.mark.parametrize("magnitude", [1, 100, 2**29])
def test_search_is_exact_across_blocks_with_ties_and_large_values(spark, magnitude):
    rng = Random(magnitude)
    vectors = [
        [rng.randint(-magnitude, magnitude) for _ in range(3)] for _ in range(400)
    ]
    vectors += (
        [[magnitude, 1, -1]] * 200 + [[0, 0, 0]] * 20 + [[], [magnitude], [1, 1, 1, 1]]
    )
    rows = list(zip(rng.sample(range(-500, 500), len(vectors)), vectors, strict=True))
    queries = rows[:-3:9] + rows[-3:]
    input_dfs = (
        with_conflicting_columns(create_literal_table(spark, input_rows, VECTOR_SCHEMA))
        for input_rows in (queries, rows)
    )
    assert collect_sorted_rows(
        top_k_search(*input_dfs, 4, query_block=16, candidate_block=128)
    ) == brute_force_top_k(queries, rows, 4)


def test_returns_results_for_all_queries_in_large_block(spark):
    rng = Random(1)
    rows = [(vec_id, [rng.randint(-9, 9), rng.randint(-9, 9)]) for vec_id in range(600)]
    vectors_df = create_literal_table(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_rows(
        top_k_search(vectors_df, vectors_df, 2)
    ) == brute_force_top_k(rows, rows, 2)


def test_sorted_lists_search_terminates_early():
    candidates = np.random.default_rng(1).normal(0, 100, (20_000, 3)).round()
    query = np.array([[5.0, -3.0, 2.0]])
    sorted_lists = SortedLists(candidates, np.arange(20_000))
    *_, scores = sorted_lists.search(query, np.array([-1]), 5)
    assert scores.tolist() == sorted(candidates @ query[0], reverse=True)[:5]
    assert sorted_lists.pairs_scored < 2000


def test_excludes_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = create_literal_table(
        spark, [*rows, (6, [1.0]), (6, [1.0])], "vec_id bigint, embedding array<float>"
    )
    vectors_df = vectors_df.withColumn("vector", quantise("embedding", 256))
    assert vectors_df.first().vector == [128, -1]
    assert collect_sorted_rows(top_k_search(vectors_df, vectors_df, 5)) == [
        (1, 1, 6, 32768),
        (1, 2, 6, 32768),
        (6, 1, 1, 32768),
    ]


def test_clamps_scores_to_int64_range(spark):
    vectors_df = create_literal_table(
        spark,
        [(1, [3e38]), (2, [1e30]), (3, [-1e30])],
        "vec_id bigint, embedding array<float>",
    )
    vectors_df = vectors_df.withColumn("vector", quantise("embedding", 256))
    result_df = top_k_search(vectors_df.filter("vec_id = 1"), vectors_df, 5)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 1 - 2**63),
    ]


def test_single_vector_has_no_neighbours(spark):
    vectors_df = create_literal_table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert top_k_search(vectors_df, vectors_df, 5).isEmpty()
