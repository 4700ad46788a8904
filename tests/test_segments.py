from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.analytics.jobs import customer_rfm_clusters
from tallyhouse.analytics.segments import ConvergenceWarning, fit_segments
from tallyhouse.expected import SqlStatementRegistry
from tallyhouse.sources.literals import create_literal_table
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
    get_sample_dir,
)

RFM_SCHEMA = (
    "customer_id bigint, recency_days int, frequency bigint, monetary decimal(20,2)"
)


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def fit_kmeans_labels(points: np.ndarray, seed: int) -> np.ndarray:
    """Return cluster labels from Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(seed)
    centroids = points[[seed]]
    while len(centroids) < 5:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, p=squared_distances / squared_distances.sum()),
            ]
        )
    labels = None
    while not np.array_equal(
        labels, new_labels := ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    ):
        labels = new_labels
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
    return labels


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, scale):
    clusters = customer_rfm_clusters(spark, get_sample_dir(scale)).toArrow()
    actual_rfm = clusters.drop_columns("segment_no")
    expected_rfm = (
        create_duckdb_connection(get_sample_dir(scale))
        .sql(SqlStatementRegistry()["customer_rfm"])
        .to_arrow_table()
    )
    assert_same_rows(actual_rfm, expected_rfm.select(actual_rfm.column_names))

    customers_pdf = clusters.to_pandas().astype(float)
    points = np.log1p(
        customers_pdf[["recency_days", "frequency", "monetary"]]
        .clip(lower=0)
        .to_numpy()
    )
    points = (points - points.mean(0)) / points.std(0)
    best_inertia = min(
        compute_inertia(points, fit_kmeans_labels(points, seed)) for seed in range(10)
    )
    assert (
        compute_inertia(points, customers_pdf.segment_no.to_numpy())
        <= 1.15 * best_inertia
    )

    mean_spend = customers_pdf.groupby("segment_no").monetary.mean()
    assert list(mean_spend.index) == [1, 2, 3, 4, 5]
    assert mean_spend.is_monotonic_decreasing


@pytest.mark.parametrize(
    "spends",
    [[], ["5"], ["900", "5", "0"], ["90000", "5.03", "5.02", "5.01", "5"]],
    ids=lambda spends: len(spends),
)
def test_at_most_k_distinct_points_get_one_segment_each(spark, spends):
    customers = [
        (customer_id, -3, 1, Decimal(spend))
        for customer_id, spend in enumerate(spends * 3)
    ]
    segments_df = (
        fit_segments(create_literal_table(spark, customers, RFM_SCHEMA))
        .select("segment_no", "monetary")
        .distinct()
    )
    assert collect_sorted_rows(segments_df) == [
        (segment_no, Decimal(spend)) for segment_no, spend in enumerate(spends, start=1)
    ]


def test_clustering_weights_points_by_customer_count(spark):
    spends = ["10", "30", "100", "300"] * 200 + [
        "1",
        "20000",
        "30000",
        "50000",
        "80000",
    ]
    customers = [
        (customer_id, 5, 1, Decimal(spend)) for customer_id, spend in enumerate(spends)
    ]
    segments_df = fit_segments(create_literal_table(spark, customers, RFM_SCHEMA))
    assert collect_sorted_rows(segments_df.groupBy("segment_no").count()) == [
        (1, 4),
        (2, 200),
        (3, 200),
        (4, 200),
        (5, 201),
    ]


def test_warns_when_max_iterations_is_reached(spark):
    customers_df = create_literal_table(
        spark, [(n, n % 90, n % 7 + 1, Decimal(n)) for n in range(300)], RFM_SCHEMA
    )
    with pytest.warns(ConvergenceWarning, match="all 2 iterations"):
        fit_segments(customers_df, restarts=1, max_iterations=2, tolerance=0.0)
