"""Build training batches that minimise padding for a given number of sequence-length buckets."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from tallyhouse.functions.columns import as_column
from tallyhouse.llm.numbering import add_group_positions, seeded_fraction
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.literals import create_literal_table

MAX_LENGTH = 4096
NUM_BUCKETS = 16
TOKEN_BUDGET = 65536


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` boundaries that minimise padding when each sequence is padded to its bucket's boundary.

    ``histogram`` maps each length to its sequence count. The unpadded token count is fixed, so minimising padding means
    minimising padded size. ``cost[b, j]`` is the minimum padded size of the ``j`` shortest lengths in ``b`` buckets.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        backpointers[1:, end] = candidate_costs.argmin(axis=1)
        cost[1:, end] = candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return boundaries[::-1]


def _split_into_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    num_sequences = greatest(ceil(col("tokens") / max_length), lit(1)).cast("int")
    start = col("piece").cast("long") * max_length
    return documents.withColumn(
        "piece", explode(sequence(lit(0), num_sequences - 1))
    ).select(
        "id",
        "piece",
        start.alias("token_start"),
        least(col("tokens") - start, lit(max_length)).cast("int").alias("n_tokens"),
    )


def _map_lengths_to_buckets(
    histogram: Mapping[int, int], buckets: int, token_budget: int
) -> list[tuple]:
    rows, first_batch, min_length = [], 0, 1
    for bucket, boundary in enumerate(find_optimal_boundaries(histogram, buckets)):
        lengths = [
            length for length in range(min_length, boundary + 1) if length in histogram
        ]
        batch_size = token_budget // boundary
        rows += [
            (length, bucket, boundary, batch_size, first_batch) for length in lengths
        ]
        first_batch += (
            sum(histogram[length] for length in lengths) + batch_size - 1
        ) // batch_size
        min_length = boundary + 1
    return rows


def pack_batches(
    documents: DataFrame,
    *,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Assign documents with known token counts to batches, returning one row per sequence.

    Documents longer than ``max_length`` are split rather than truncated: ``piece`` is the zero-based sequence index,
    and each sequence has ``n_tokens`` tokens starting at ``token_start``. Optimal buckets are computed from the full
    sequence-length histogram, which has at most ``max_length`` rows. A sequence is padded to the ``padded_length`` of
    its ``bucket``. Each bucket is shuffled using ``seed`` and split into batches of as many padded sequences as fit in
    ``token_budget``; only its last batch can be smaller. ``batch_id`` and ``slot`` are zero-based and contiguous.

    A document whose count is null, zero or negative gets one row with no tokens and a null bucket and batch. Duplicate
    rows and null ids are packed normally, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and the token budget must hold a sequence of the maximum length."
        )
    num_tokens = greatest(as_column(length_column).cast("long"), lit(0))
    token_counts = materialize(
        documents.select(as_column(id_column).alias("id"), num_tokens.alias("tokens"))
    )
    sequences = _split_into_sequences(token_counts, max_length)

    histogram = dict(
        sequences.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    bucket_lookup = create_literal_table(
        documents.sparkSession,
        _map_lengths_to_buckets(histogram, buckets, token_budget),
        "n_tokens int, bucket int, padded_length int, batch_rows long, first_batch long",
    )
    bucketed = sequences.join(broadcast(bucket_lookup), "n_tokens", "left")
    random_key = seeded_fraction(seed, "id", "piece")
    numbered = add_group_positions(
        bucketed, col("bucket"), random_key, ["id", "piece", "n_tokens"]
    )
    return numbered.select(
        col("id").alias(id_column),
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        expr("first_batch + position div batch_rows").alias("batch_id"),
        (col("position") % col("batch_rows")).cast("int").alias("slot"),
    )
