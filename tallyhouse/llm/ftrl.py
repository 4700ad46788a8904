"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader with elastic-net penalties.

The update is FTRL-Proximal (McMahan et al., 2013). In each epoch, every shard of the examples is trained from the same
initial state, and the resulting states are averaged (iterative parameter mixing; McDonald et al., 2010).

Examples are rows of ``label`` (a class index), ``features``, ``values`` and ``lot``, a hash that determines their shard
and training order. This makes the model independent of the input partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod

from tallyhouse.llm.batches import Batches, map_batches

EXAMPLE_COLUMNS = "label int, features array<int>, values array<float>, lot long"

_EXAMPLES_PER_SHARD = 4000
_TEMPERATURES = np.geomspace(1 / 32, 32, 161)


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters: learning rate (alpha), damping of early steps (beta), L1 and L2 penalties, and epochs."""

    learning_rate: float = 2.0
    damping: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated gradients ``z`` and squared gradients ``n``; 0 where ``|z| <= l1``."""
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / (
            (self.damping + np.sqrt(n)) / self.learning_rate + self.l2
        )


@dataclass(frozen=True)
class SparseWeights:
    """Stores a row of class weights per feature with a non-zero weight. All other features map to all-zero row 0."""

    row_of_feature: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseWeights":
        is_active = dense.any(axis=1)
        return cls(
            (np.cumsum(is_active) * is_active).astype(np.int32),
            np.insert(dense[is_active], 0, 0, axis=0),
        )

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (
            values @ self.rows.take(self.row_of_feature.take(features), axis=0)
        ).astype(np.float64)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _iter_examples(
    examples: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for label, features, values in zip(
        examples["label"].to_pylist(), examples["features"], examples["values"]
    ):
        yield label, features.values.to_numpy(), values.values.to_numpy()


def _run_epoch(
    examples: DataFrame, num_shards: int, state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Train for one epoch and return the state deltas averaged over shards, with at most one row per weight."""
    shape = state.shape
    active_features = np.flatnonzero(state.any(axis=(0, 2)))
    active_state = state[:, active_features]

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = np.zeros(shape, np.float32)
        local_state[:, active_features] = active_state
        for label, features, values in _iter_examples(
            shard.sort_by([("lot", "ascending"), ("label", "ascending")])
        ):
            z, n = local_state.take(features, axis=1)
            weights = config.weights(z, n)
            error = np.exp(log_softmax(values @ weights))
            error[label] -= 1
            gradient = np.outer(values, error)
            new_n = n + gradient**2
            local_state[0, features] = (
                z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(n)) / config.learning_rate * weights
            )
            local_state[1, features] = new_n
        local_state[:, active_features] -= active_state
        delta = local_state.reshape(2, -1)
        indices = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            {"cell": indices, "pull": delta[0, indices], "squares": delta[1, indices]}
        )

    return (
        examples.withColumn("shard", pmod("lot", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell long, pull float, squares float")
        .groupBy("cell")
        .agg(
            (F.sum("pull") / num_shards).alias("pull"),
            (F.sum("squares") / num_shards).alias("squares"),
        )
        .toArrow()
    )


def fit(
    examples: DataFrame, num_features: int, num_classes: int, config: TrainingConfig
) -> SparseWeights:
    """Train the model on materialized examples, which are read once per epoch."""
    num_shards = max(math.ceil(examples.count() / _EXAMPLES_PER_SHARD), 1)
    state = np.zeros((2, num_features, num_classes), np.float32)
    for _ in range(config.epochs):
        indices, *delta = (
            column.to_numpy()
            for column in _run_epoch(examples, num_shards, state, config).columns
        )
        state.reshape(2, -1)[:, indices] += np.array(delta, np.float32)
    return SparseWeights.of(config.weights(*state))


def fit_temperature(examples: DataFrame, weights: SparseWeights) -> float:
    """Return the softmax temperature that minimises log loss on held-out examples, or 1 if there are none.

    With n examples, labels are smoothed by 1 / (n + 2) (Platt, 1999). Otherwise a small sample that happens to be
    classified perfectly would make the model overconfident.
    """
    smoothing = 1 / (examples.count() + 2)

    def compute_losses(
        label: int, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        neg_log_probs = -log_softmax(
            weights.logits(features, values) / _TEMPERATURES[:, None]
        )
        return (1 - smoothing) * neg_log_probs[
            :, label
        ] + smoothing * neg_log_probs.mean(axis=1)

    def sum_batch_losses(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "temperature": _TEMPERATURES,
                    "loss": sum(starmap(compute_losses, _iter_examples(batch))),
                }
            )

    grouped_losses = map_batches(
        examples, sum_batch_losses, "temperature double, loss double"
    ).groupBy("temperature")
    best = (
        grouped_losses.agg(F.round(F.sum("loss"), 6).alias("loss"))
        .orderBy("loss", desc("temperature"))
        .first()
    )
    return best["temperature"] if best else 1.0
