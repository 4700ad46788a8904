"""Find the connected components of a graph of any size by iterative contraction.

Each task finds the components of a bounded block of edges and picks a root for each. If a node gets different roots
from different blocks, those roots are connected in the next, smaller graph. Roots are re-randomised at each level, so
the expected number of levels is logarithmic in the graph size, even for a long chain.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    min_by,
)

from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.scratch import materialize

EDGES_PER_BLOCK = 500_000

# The increment and the first multiplier of the SplitMix64 generator.
_HASH_INCREMENT = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a seeded, collision-free hash of each node."""
    mixed = (
        nodes.view(np.uint64) + np.uint64(seed * _HASH_INCREMENT % 2**64)
    ) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(31))) * _HASH_MULTIPLIER).view(np.int64)


def _find_component_roots(
    edges: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a (2, n) edge array and their roots. A component's root is its node with the lowest hash."""
    _, first_indices, endpoints = np.unique(
        _hash_nodes(edges.ravel(), seed), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def find_roots_by_block(
    edge_arrays: Iterable[np.ndarray], seed: int = 0, block_links: int = EDGES_PER_BLOCK
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield nodes and their roots from a stream of (2, n) edge arrays, in blocks of about ``block_links`` edges."""
    block, num_edges = [], 0
    for edges in edge_arrays:
        block.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= block_links:
            yield _find_component_roots(np.hstack(block), seed)
            block, num_edges = [], 0
    if num_edges:
        yield _find_component_roots(np.hstack(block), seed)


def _find_partition_roots(batches: Batches, seed: int, block_links: int) -> Batches:
    edge_arrays = (
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    for nodes, roots in find_roots_by_block(edge_arrays, seed, block_links):
        yield pa.record_batch(
            {"node": nodes, "root": roots, "lot": _hash_nodes(roots, seed)}
        )


def connected_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` with a ``component`` id, one of its members. ``edges`` has two non-null long columns."""
    levels, edges = [], materialize(edges)
    while not levels or not edges.isEmpty():
        blocks = edges.coalesce(max(math.ceil(edges.count() / block_links), 1))
        find_roots = partial(
            _find_partition_roots, seed=len(levels), block_links=block_links
        )
        # A node has at most one root per block, regardless of its degree.
        level = materialize(
            map_batches(blocks, find_roots, "node long, root long, lot long")
            .groupBy("node")
            .agg(
                min_by("root", "lot").alias("parent"),
                collect_set("root").alias("roots"),
            )
        )
        levels.append(level.select("node", "parent"))
        edges = materialize(
            level.select(
                "parent", explode(array_remove("roots", col("parent")))
            ).distinct()
        )

    components = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        joined = lookup_join(
            level,
            components.toDF("parent", "component"),
            "parent",
            "left",
            spread_by="node",
        )
        components = materialize(
            joined.select("node", coalesce("component", "parent").alias("component"))
        )
    return components
