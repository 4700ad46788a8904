"""Connect 64-bit fingerprints within a small Hamming distance, using meet-in-the-middle ball hashing.

Two fingerprints are within a radius if and only if they share a variant that lies within half the radius of each,
rounded down for one (the inner ball) and up for the other (the outer ball). So every fingerprint emits all variants
in its outer ball, which contains the inner ball, and a shuffle co-locates equal variants.

A radius of 3 means 2,081 variants per fingerprint. To reduce the shuffle size, variants are bucketed by their
XOR-fold. Flipping a bit of a value flips one bit of its fold, so a ball maps to a few dozen buckets, which are the
same for all fingerprints with the same fold. Those fingerprints are sent to each bucket in chunks, one chunk per row,
and the receiving task enumerates their variants.

A very large cluster of near duplicates skews the buckets around its centre. Skewed buckets are detected up front and
shuffled by variant instead: the number of fingerprints per variant is bounded by the ball size, however dense the
cluster.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    shiftrightunsigned,
    when,
)

from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.llm.components import find_roots_by_block
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import get_shuffle_partitions
from tallyhouse.sources.literals import create_literal_table

MAX_RADIUS = 6
SKEW_THRESHOLD = 2**22

_BITS = 64
_MIN_BUCKET_BITS = 12
_VARIANTS_PER_BUCKET = 2**20
# Small enough to fit in the CPU cache.
_VARIANTS_PER_BATCH = 2**15
_FINGERPRINTS_PER_CHUNK = 2**10
_FINGERPRINTS_EMITTED_PER_TASK = 2**23
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    slices = (values >> np.uint64(start) for start in range(0, _BITS, bits))
    return reduce(operator.xor, slices) & np.uint64(2**bits - 1)


def _xor_fold_column(values: Column, bits: int) -> Column:
    slices = (shiftrightunsigned(values, start) for start in range(0, _BITS, bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), slices).bitwiseAND(
        2**bits - 1
    )


class _Bucket(NamedTuple):
    """A bucket's concatenated fingerprint chunks, with each chunk's move (its fold XOR the bucket id) and size."""

    fingerprints: np.ndarray
    moves: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class _Ball:
    """A Hamming ball, stored as bit masks (``flips``) sorted by their XOR-folds (``moves``)."""

    flips: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, radius: int, bucket_bits: int) -> "_Ball":
        bit_combinations = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(_BITS), count)
        )
        flips = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        moves = _xor_fold(flips, bucket_bits)
        order = np.argsort(moves)
        return cls(flips[order], moves[order])

    def variants(self, bucket: _Bucket) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of the bucket's variants and their source fingerprints, one row per fingerprint."""
        offsets = np.searchsorted(self.moves, bucket.moves)
        counts = np.searchsorted(self.moves, bucket.moves, side="right") - offsets
        for count in set(counts.tolist()) - {0}:
            chunk_mask = counts == count
            flips = self.flips[offsets[chunk_mask, None] + np.arange(count)]
            sources = bucket.fingerprints[chunk_mask.repeat(bucket.sizes)]
            chunk_indices = np.arange(len(flips)).repeat(bucket.sizes[chunk_mask])
            batch_size = max(_VARIANTS_PER_BATCH // count, 1)
            for start in range(0, len(sources), batch_size):
                batch_slice = slice(start, start + batch_size)
                yield flips.take(chunk_indices[batch_slice], axis=0) ^ sources[
                    batch_slice, None
                ], sources[batch_slice]


def _iter_buckets(batches: Batches) -> Iterator[_Bucket]:
    """Yield each bucket of a partition that is sorted by bucket."""

    def iter_bucket_slices() -> Iterator[tuple[np.int64, pa.Array, pa.Array]]:
        for batch in filter(len, batches):
            buckets = batch["bucket"].to_numpy()
            moves = batch["move"]
            chunks = batch["fingerprints"]
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(buckets)) + 1, len(buckets)]
            ):
                yield buckets[start], moves[start:end], chunks[start:end]

    for _, parts in groupby(iter_bucket_slices(), key=operator.itemgetter(0)):
        moves, chunks = map(pa.concat_arrays, zip(*(part[1:] for part in parts)))
        fingerprints = chunks.flatten().to_numpy()
        sizes = chunks.value_lengths().to_numpy()
        yield _Bucket(
            fingerprints.view(np.uint64), moves.to_numpy().view(np.uint64), sizes
        )


def _find_candidate_pairs(
    bucket: _Bucket, inner: _Ball, outer: _Ball
) -> Iterator[np.ndarray]:
    """Pair each variant's source fingerprints with its hub: the smallest fingerprint whose inner ball contains it.

    The hub is within the radius of every source, so these pairs give the same connectivity as pairing all sources.
    """
    inner_batches = [
        (variants.ravel(), sources.repeat(variants.shape[1]))
        for variants, sources in inner.variants(bucket)
    ]
    if not inner_batches:
        return
    variants, sources = map(np.concatenate, zip(*inner_batches))
    order = np.argsort(variants)
    variants, sources = variants[order], sources[order]
    starts = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
    inner_variants = variants[starts]
    hubs = np.minimum.reduceat(sources, starts)

    # Nearly all outer variants have no match. A single-hash Bloom filter rejects them faster than a binary search.
    hash_bits = len(inner_variants).bit_length() + 5
    hash_shift = np.uint64(_BITS - hash_bits)
    bloom_filter = np.zeros(2**hash_bits, bool)
    bloom_filter[(inner_variants * _HASH_MULTIPLIER >> hash_shift).view(np.int64)] = (
        True
    )

    for variants, sources in outer.variants(bucket):
        hits = np.flatnonzero(
            bloom_filter.take(
                (variants * _HASH_MULTIPLIER >> hash_shift).view(np.int64)
            )
        )
        variants, sources = variants.take(hits), sources[hits // variants.shape[1]]
        indices = np.minimum(
            np.searchsorted(inner_variants, variants), len(inner_variants) - 1
        )
        # A close pair also matches through the smaller fingerprint's inner ball, so the reverse order can be skipped.
        is_match = (inner_variants[indices] == variants) & (hubs[indices] < sources)
        yield np.stack([hubs[indices[is_match]], sources[is_match]])


def _find_partition_edges(
    batches: Batches, radius: int, inner: _Ball, outer: _Ball
) -> Batches:
    verified = (
        pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= radius].view(np.int64)
        for bucket in _iter_buckets(batches)
        for pairs in _find_candidate_pairs(bucket, inner, outer)
    )
    for nodes, roots in find_roots_by_block(verified):
        yield pa.record_batch(
            {"fingerprint": nodes[nodes != roots], "reaches": roots[nodes != roots]}
        )


def _chunk_fingerprints(folded: DataFrame) -> DataFrame:
    """Collect the ``fingerprints`` of each ``fold`` into bounded chunks, one per row, numbered by ``lot``."""
    row_number = F.row_number().over(Window.partitionBy("fold").orderBy("fingerprint"))
    chunked = folded.withColumn("lot", ceil(row_number / _FINGERPRINTS_PER_CHUNK))
    return chunked.groupBy("fold", "lot").agg(
        collect_list("fingerprint").alias("fingerprints")
    )


def _explode_to_buckets(folded: DataFrame, ball: _Ball) -> DataFrame:
    """Explode each row into one per ``bucket`` of its ball, with that bucket's ``move`` and ``variants`` count."""
    moves, variant_counts = np.unique(ball.moves.view(np.int64), return_counts=True)
    move_counts = arrays_zip(
        lit(moves).alias("move"), lit(variant_counts).alias("variants")
    )
    return folded.select("*", inline(move_counts)).withColumn(
        "bucket", col("fold").bitwiseXOR(col("move"))
    )


def _find_skewed_buckets(folded: DataFrame, ball: _Ball, threshold: int) -> DataFrame:
    """Return the buckets with more than ``threshold`` variants, computed from the fingerprint count per fold alone."""
    bucket_counts = _explode_to_buckets(folded.groupBy("fold").count(), ball)
    loads = bucket_counts.groupBy("bucket").agg(
        F.sum(col("count") * col("variants")).alias("load")
    )
    return materialize(loads.filter(col("load") > threshold).select("bucket"))


def _find_edges_by_variant(bucketed: DataFrame, radius: int, outer: _Ball) -> DataFrame:
    """Shuffle by variant and connect each variant's source fingerprints to its hub."""
    flip_rows = zip(
        outer.moves.view(np.int64).tolist(),
        outer.flips.view(np.int64).tolist(),
        strict=True,
    )
    flips = create_literal_table(
        bucketed.sparkSession, flip_rows, "move long, flip long"
    )
    sources = bucketed.select("move", explode("fingerprints").alias("fingerprint"))
    variants = sources.join(broadcast(flips), "move").select(
        "fingerprint", col("fingerprint").bitwiseXOR(col("flip")).alias("variant")
    )

    def distance_to(other: str) -> Column:
        return bit_count(col("fingerprint").bitwiseXOR(col(other)))

    inner_source = when(distance_to("variant") <= radius // 2, col("fingerprint"))
    pairs = variants.select(
        "fingerprint",
        F.min(inner_source).over(Window.partitionBy("variant")).alias("reaches"),
    )
    return pairs.filter(distance_to("reaches").between(1, radius)).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return edges with the same connected components as all pairs within the radius, without enumerating the pairs.

    ``fingerprints`` must hold distinct values in the long column ``fingerprint``, and is read several times. The bucket
    count scales with the input, and no task loads a bucket with more than ``skew_threshold`` variants. The threshold
    affects only the plan, never connectivity. Candidate pairs are verified and deduplicated.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must lie between 0 and {MAX_RADIUS} bits.")
    inner_radius = radius // 2
    outer_radius = radius - radius // 2
    spark = fingerprints.sparkSession
    num_fingerprints = fingerprints.count()
    num_variants = num_fingerprints * sum(
        math.comb(_BITS, num_flips) for num_flips in range(outer_radius + 1)
    )
    bucket_bits = max(
        (num_variants // _VARIANTS_PER_BUCKET).bit_length(), _MIN_BUCKET_BITS
    )
    inner = _Ball.of(inner_radius, bucket_bits)
    outer = _Ball.of(outer_radius, bucket_bits)

    num_emitted = num_fingerprints * len(np.unique(outer.moves))
    num_partitions = max(
        num_emitted // _FINGERPRINTS_EMITTED_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    folded = fingerprints.select(
        "fingerprint", _xor_fold_column(col("fingerprint"), bucket_bits).alias("fold")
    )
    bucketed = _explode_to_buckets(
        _chunk_fingerprints(folded).repartition(num_partitions, "fold", "lot"), outer
    )

    def find_edges_by_bucket(rows: DataFrame) -> DataFrame:
        # Each row expands to many variants, so small partitions must not be coalesced.
        shuffled = rows.select("bucket", "move", "fingerprints").repartition(
            get_shuffle_partitions(spark), "bucket"
        )
        find_edges = partial(
            _find_partition_edges, radius=radius, inner=inner, outer=outer
        )
        return map_batches(
            shuffled.sortWithinPartitions("bucket"),
            find_edges,
            "fingerprint long, reaches long",
        )

    skewed_buckets = (
        _find_skewed_buckets(folded, outer, skew_threshold)
        if num_variants > skew_threshold
        else None
    )
    if skewed_buckets is None or skewed_buckets.isEmpty():
        return find_edges_by_bucket(bucketed)
    regular_rows, skewed_rows = (
        lookup_join(bucketed, skewed_buckets, "bucket", how, spread_by="fingerprints")
        for how in ("anti", "semi")
    )
    return find_edges_by_bucket(regular_rows).union(
        _find_edges_by_variant(skewed_rows, radius, outer)
    )
