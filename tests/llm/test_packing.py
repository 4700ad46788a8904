from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.packing import find_optimal_boundaries, pack_batches
from tallyhouse.sources.literals import create_literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    get_largest_partition_share,
    collect_sorted_rows,
    get_sample_dir,
)

TOKEN_COUNT_SCHEMA = "doc_id bigint, n_tokens bigint"


def count_padding_tokens(histogram: Counter, boundaries) -> int:
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("seed", range(10))
@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_boundaries_minimise_padding(seed, buckets):
    rng = Random(seed)
    histogram = Counter(
        {
            length: rng.choice([1, 1, 5, 10**12])
            for length in rng.sample(range(1, 60), 10)
        }
    )
    *shorter_lengths, max_length = sorted(histogram)
    min_padding = min(
        count_padding_tokens(histogram, [*splits, max_length])
        for splits in combinations(shorter_lengths, min(buckets, 10) - 1)
    )
    boundaries = find_optimal_boundaries(histogram, buckets)
    assert len(boundaries) <= buckets
    assert count_padding_tokens(histogram, boundaries) == min_padding


def test_fills_batches_within_budget_and_preserves_all_tokens(spark, any_size):
    rng = Random(1)
    token_counts = [
        (doc_id, rng.choice([7, rng.randint(1, 300)])) for doc_id in range(900)
    ]
    df = create_literal_table(spark, token_counts, TOKEN_COUNT_SCHEMA)
    rows = pack_batches(df, max_length=100, buckets=5, token_budget=450).collect()

    histogram = Counter(row.n_tokens for row in rows)
    assert sum(
        row.padded_length - row.n_tokens for row in rows
    ) == count_padding_tokens(histogram, find_optimal_boundaries(histogram, 5))
    expected_chunks = [
        (doc_id, offset // 100, offset, min(100, count - offset))
        for doc_id, count in token_counts
        for offset in range(0, count, 100)
    ]
    assert sorted(row[:4] for row in rows) == expected_chunks

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_buckets = []
    for batch in batches.values():
        [length] = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= 450
        partial_batch_buckets += [length] * ((len(batch) + 1) * length <= 450)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))

    repacked_df = pack_batches(
        df.repartition(5), max_length=100, buckets=5, token_budget=450
    )
    assert sorted(repacked_df.collect()) == sorted(rows)


def test_skewed_bucket_is_spread_across_partitions(spark, as_if_large):
    same_length_df = spark.range(20_000).selectExpr("id as doc_id", "50 as n_tokens")
    assert get_largest_partition_share(pack_batches(same_length_df)) < 0.25


def test_packing_preserves_edge_case_rows(spark):
    token_counts = [(1, None), (2, 0), (3, -4), (None, 5), (4, 5), (4, 5), (5, 10**7)]
    packed_rows = pack_batches(
        with_conflicting_columns(
            create_literal_table(spark, token_counts, TOKEN_COUNT_SCHEMA)
        )
    ).collect()
    assert sorted(row.doc_id for row in packed_rows if row.batch_id is None) == [
        1,
        2,
        3,
    ]
    assert sorted(row.slot for row in packed_rows if row.batch_id == 0) == [0, 1, 2]
    assert sum(row.n_tokens for row in packed_rows) == 10**7 + 15


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="token budget"):
        pack_batches(
            create_literal_table(spark, [], TOKEN_COUNT_SCHEMA),
            max_length=10,
            token_budget=9,
        )


def test_job_preserves_token_count_per_document(spark):
    token_totals_df = (
        jobs.training_batches(spark, get_sample_dir("sf0.001"))
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert collect_sorted_rows(token_totals_df) == collect_sorted_rows(
        jobs.document_tokens(spark, get_sample_dir("sf0.001")), "doc_id", "n_tokens"
    )
