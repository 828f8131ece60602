from itertools import product

import numpy as np
import pytest

from ridecast.operators.clustering import k_means
from tests.rows import make_df


def cluster(spark, points: np.ndarray):
    points_df = make_df(
        spark, {"vector": "array<double>"}, [(point,) for point in points.tolist()]
    )
    result_pdf = k_means(points_df, "vector", 4).toPandas()
    return (
        np.vstack(result_pdf.vector),
        result_pdf.cluster.to_numpy(),
        result_pdf.squared_distance.to_numpy(),
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_k_means_finds_optimal_clustering_for_small_input(spark):
    points, labels, distances = cluster(spark, np.random.default_rng(1).random((7, 3)))
    min_inertia = min(
        compute_inertia(points, np.array(assignment))
        for assignment in product(range(4), repeat=7)
    )
    assert (
        distances.sum() == pytest.approx(min_inertia) == compute_inertia(points, labels)
    )


def test_k_means_converges_on_full_dataset(spark):
    points, labels, distances = cluster(spark, np.random.default_rng(2).random((60, 2)))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (centroid_distances.argmin(axis=1) == labels).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1))


def test_distant_outliers_form_singleton_clusters(spark):
    inliers = np.random.default_rng(3).normal(0, 0.001, (20_000, 3))
    points = np.vstack([inliers, np.eye(3)])
    _, _, distances = cluster(spark, points)
    assert distances.sum() == pytest.approx(
        compute_inertia(points, np.array([0] * len(inliers) + [1, 2, 3]))
    )


def test_fewer_distinct_points_than_clusters(spark):
    _, labels, distances = cluster(spark, np.array([[0.1, 0.9]] * 5 + [[0.5, 0.5]]))
    assert len(set(labels)) == 2
    assert distances == pytest.approx(0)
