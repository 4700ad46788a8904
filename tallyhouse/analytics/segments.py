"""Customer segmentation using k-means on recency, frequency and monetary (RFM) values."""

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.plans.concurrency import run_concurrently
from tallyhouse.plans.scratch import materialize

Centroid = Sequence[float]

RESTARTS = 8
MAX_ITERATIONS = 300
# A run has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

_SEEDING_PASSES = 3


class ConvergenceWarning(RuntimeWarning):
    """The selected k-means run reached the iteration limit and may not have converged."""


def _standardize_features(buyers: DataFrame) -> list[Column]:
    """Log-transform the RFM values to reduce skew, then scale each to zero mean and unit variance."""
    features = [
        log1p(greatest("recency_days", lit(0))),
        log1p("frequency"),
        log1p("monetary"),
    ]
    stats = buyers.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]


def _fit_centroids(
    points: DataFrame,
    num_segments: int,
    seed: int,
    restarts: int,
    max_iterations: int,
    tolerance: float,
) -> list[Centroid]:
    """Return the centroids of the lowest-cost k-means restart, since a single run may reach a poor local optimum.

    Duplicate points are not collapsed into weighted rows because k-means|| initialization ignores weights.
    """
    distinct_points = points.distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return [row.point for row in distinct_points]
    training_df = materialize(points.select(array_to_vector("point").alias("features")))

    def fit_model(run_index: int) -> KMeansModel:
        options = {
            "initSteps": _SEEDING_PASSES,
            "maxIter": max_iterations,
            "tol": tolerance,
        }
        return KMeans(k=num_segments, seed=seed + run_index, **options).fit(training_df)

    models = run_concurrently(points.sparkSession, range(restarts), fit_model).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        message = f"k-means used all {max_iterations} iterations; allow more for settled segments."
        warnings.warn(message, ConvergenceWarning, stacklevel=3)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    """Return the 1-based index of the nearest centroid for each row."""
    squared_distances = array(
        *[
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    return array_position(squared_distances, array_min(squared_distances))


def fit_segments(
    rfm_values: DataFrame,
    num_segments: int = 5,
    seed: int = 42,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Cluster all buyers and add ``segment_no``, numbered from 1 in descending order of mean spend.

    Each iteration of each restart scans all buyers. Emits a ``ConvergenceWarning`` if the selected run reaches
    ``max_iterations``.
    """
    buyers = materialize(rfm_values)
    features = _standardize_features(buyers)
    points = buyers.select(array(*features).alias("point"))
    centroids = _fit_centroids(
        points, num_segments, seed, restarts, max_iterations, tolerance
    )
    assignments = buyers.withColumn("centre", _nearest_centroid(features, centroids))

    cluster_spend = (
        assignments.groupBy("centre").agg(avg("monetary").alias("mean")).collect()
    )
    clusters_by_spend = [
        row.centre
        for row in sorted(cluster_spend, key=lambda row: (-row.mean, row.centre))
    ]
    segment_no = array_position(
        lit(clusters_by_spend).cast("array<bigint>"), col("centre")
    )
    return assignments.select(
        *buyers.columns, segment_no.cast("int").alias("segment_no")
    )
