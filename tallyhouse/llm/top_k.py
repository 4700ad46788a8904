"""Exact top-k search by inner product, with the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates and queries are split into blocks of bounded size, and each pair of query and candidate blocks is
searched within a task. Neither side is collected or broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.operators.ranking import get_top_k_per_group
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.sizing import get_shuffle_partitions

BLOCK_ROWS = 8192

_QUERIES_PER_BATCH = 256
_INT64_INFO = np.iinfo(np.int64)
_NO_SCORE = _INT64_INFO.min


def quantise(vector: ColumnLike, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    vector = as_column(vector).cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x * scale)))


def _to_padded_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad the vectors into matrices of equal width, using the fastest dtype that keeps inner products exact."""
    column_lengths = [
        pc.list_value_length(vectors).to_numpy() for vectors in vector_columns
    ]
    width = max(1, *(int(lengths.max()) for lengths in column_lengths))
    matrices = [np.zeros((len(lengths), width), np.int64) for lengths in column_lengths]
    for matrix, lengths, vectors in zip(matrices, column_lengths, vector_columns):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
    max_score = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    dtype = (
        np.float64
        if max_score < 2**53
        else np.int64 if max_score <= _INT64_INFO.max else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, _NO_SCORE + 1, _INT64_INFO.max)
        if products.dtype == object
        else products
    ).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores in descending order, with their ids. Ties go to the smaller id."""
    rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    scores = scores[rows, columns]
    ids = ids[rows, columns]
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    top_indices = np.lexsort((ids, ~scores, rows))[row_starts[:, None] + np.arange(k)]
    return scores[top_indices], ids[top_indices]


class SortedLists:
    """An index over a block of candidates, with one list per dimension sorted by component value."""

    def __init__(self, candidates: np.ndarray, ids: np.ndarray):
        self._candidates, self._ids = candidates, ids
        self._lists = np.argsort(candidates, axis=0)
        self._components = np.take_along_axis(candidates, self._lists, axis=0)
        self.pairs_scored = 0

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` candidates as an array with three rows: query ids, candidate ids and scores.

        A query scans a list in descending order if its own component is non-negative, and in ascending order otherwise.
        All queries advance in lockstep, and each new candidate is scored in full exactly once. The components at the
        current depth give an upper bound on the score of any unseen candidate, so a query stops as soon as that bound
        falls below its ``k``-th score.
        """
        lists, components = self._lists, self._components
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        unseen = np.ones(len(lists), bool)
        depth = 0
        while len(active) and unseen.any():
            start = depth
            depth = min(depth + depth // 2 + 1, len(lists))
            active_queries = queries[active]
            descending = active_queries >= 0
            frontier = (
                lists[::-1][start:depth, descending.any(axis=0)],
                lists[start:depth, ~descending.all(axis=0)],
            )
            new_indices = np.unique(np.concatenate(frontier, axis=None))
            new_indices = new_indices[unseen[new_indices]]
            unseen[new_indices] = False

            scores = _as_scores(active_queries @ self._candidates[new_indices].T)
            scores[query_ids[active, None] == self._ids[new_indices]] = _NO_SCORE
            self.pairs_scored += scores.size
            best_scores[active], best_ids[active] = _select_top_k(
                np.hstack([best_scores[active], scores]),
                np.hstack(
                    [
                        best_ids[active],
                        np.broadcast_to(self._ids[new_indices], scores.shape),
                    ]
                ),
                k,
            )
            bound = _as_scores(
                (
                    active_queries
                    * np.where(descending, components[-depth], components[depth - 1])
                ).sum(axis=1)
            )
            active = active[
                bound >= best_scores[active, -1]
            ]  # An equal score with a smaller id would still win.
        return np.stack(np.broadcast_arrays(query_ids[:, None], best_ids, best_scores))[
            :, best_scores != _NO_SCORE
        ]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        as_column(id_column).cast("long").alias("id"),
        as_column(vector_column).cast("array<long>").alias("vector"),
    )
    return vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_block: int = BLOCK_ROWS,
    candidate_block: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, one-based ``rank``, candidate id and ``score``.

    Both inputs must have integer ids and integer vectors; see ``quantise``. Ties go to the smaller id, and a query never
    matches its own id. Scores are exact but clamped to the long range. Shorter vectors are zero-padded. Rows with a
    null id, vector or component are dropped. Duplicate candidates can occupy several ranks; queries are deduplicated
    by id, keeping the minimum vector. If there are fewer than ``k`` candidates, all are returned. Empty input returns
    no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    queries = materialize(
        _filter_valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates, id_column, vector_column).withColumn(
        "row", monotonically_increasing_id()
    )
    candidates = materialize(candidates)
    num_query_blocks = max(math.ceil(queries.count() / query_block), 1)
    num_candidate_blocks = max(math.ceil(candidates.count() / candidate_block), 1)
    num_tasks = min(
        num_query_blocks * num_candidate_blocks,
        get_shuffle_partitions(queries.sparkSession),
    )

    def partition_by_block_pair(
        df: DataFrame, query_block_id: Column, candidate_block_id: Column
    ) -> DataFrame:
        with_block_ids = df.select(
            "id",
            "vector",
            query_block_id.alias("asking"),
            candidate_block_id.alias("asked"),
        )
        pair_id = col("asking").cast("long") * num_candidate_blocks + col("asked")
        assigned = with_block_ids.select(
            "id",
            "vector",
            pair_id.alias("visit"),
            (pair_id % num_tasks).cast("int").alias("task"),
        )
        return assigned.repartitionById(num_tasks, "task")

    def hash_to_block(column: str, num_blocks: int) -> Column:
        return pmod(xxhash64(column), lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if query_table.num_rows and candidate_table.num_rows:
            query_vectors, candidate_vectors = _to_padded_matrices(
                query_table["vector"], candidate_table["vector"]
            )
            index = SortedLists(candidate_vectors, candidate_table["id"].to_numpy())
            query_ids = query_table["id"].to_numpy()
            batches = (
                slice(start, start + _QUERIES_PER_BATCH)
                for start in range(0, len(query_ids), _QUERIES_PER_BATCH)
            )
            results += [
                index.search(query_vectors[batch], query_ids[batch], k)
                for batch in batches
            ]
        return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])

    query_groups = partition_by_block_pair(
        queries,
        hash_to_block("id", num_query_blocks),
        explode_block_ids(num_candidate_blocks),
    ).groupBy("task", "visit")
    candidate_groups = partition_by_block_pair(
        candidates,
        explode_block_ids(num_query_blocks),
        hash_to_block("row", num_candidate_blocks),
    ).groupBy("task", "visit")
    block_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, "query_id long, id long, score long"
    )
    top_k = get_top_k_per_group(block_top_k, ["query_id"], [desc("score"), "id"], k)
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")
