"""Test clustering, quality metrics and PCA against NumPy reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from moodmill.operators.cluster_quality import evaluate_clustering
from moodmill.operators.staging import literal_table
from moodmill.plans.posts.clusters import describe_risk_profiles, build_risk_profiles
from tests.support import (
    pairwise_distances,
)


def to_feature_matrix(rows, columns, standardize=False):
    matrix = np.array([[row[name] for name in columns] for row in rows], float)
    return (
        (matrix - matrix.mean(axis=0)) / matrix.std(axis=0) if standardize else matrix
    )


def lowest_inertia(points, k, n_init=40):
    rng = np.random.default_rng(11)
    min_inertia = np.inf
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(25):
            sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        min_inertia = min(min_inertia, sq_distances.min(axis=1).sum())
    return min_inertia


def assert_good_clustering(points, labels):
    labels = np.array(labels)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert np.square(points - centroids[labels]).sum() <= 1.05 * lowest_inertia(
        points, 3
    )


def reference_cluster_metrics(points, labels):
    masks = [np.array(labels) == label for label in np.unique(labels)]
    sizes = np.sum(masks, axis=1)
    cluster_idx = np.argmax(masks, axis=0)
    dist_sums = pairwise_distances(points) @ np.transpose(masks)
    intra_dist = dist_sums[np.transpose(masks)] / np.maximum(sizes[cluster_idx] - 1, 1)
    inter_dist = np.where(np.transpose(masks), np.inf, dist_sums / sizes).min(axis=1)
    silhouettes = np.where(
        sizes[cluster_idx] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )
    centroids = np.array([points[mask].mean(axis=0) for mask in masks])
    k = len(masks)
    between_var = np.square(centroids[cluster_idx] - points.mean(axis=0)).sum() / (
        k - 1
    )
    within_var = np.square(points - centroids[cluster_idx]).sum() / (len(points) - k)
    radii = masks @ np.linalg.norm(points - centroids[cluster_idx], axis=1) / sizes
    ratios = np.add.outer(radii, radii) / (
        pairwise_distances(centroids) + np.diag([np.inf] * k)
    )
    return (
        len(points),
        silhouettes.mean(),
        between_var / within_var,
        ratios.max(axis=1).mean(),
    )


def test_risk_tiers_and_interpretations(spark):
    rows = [(1, 20, 2, 1), (0, 500, 0, 1), (0, 300, 0, 0), (None, 5, 9, 1)]
    schema = "optimized_cluster int, text_length int, suicide_keyword_count int, class_label int"
    profiles = build_risk_profiles(literal_table(spark, rows, schema))
    risk_tiers = sorted(
        profiles.select("cluster", "n_posts", "risk_tier", "acute").collect()
    )
    assert risk_tiers == [
        (0, 2, "medium", False),
        (1, 1, "high", True),
        (2, 0, "low", False),
    ]
    descriptions = sorted(describe_risk_profiles(profiles).collect())
    assert [row.cluster for row in descriptions] == [
        1,
        0,
        2,
    ] and "acute" in descriptions[0].interpretation


@pytest.mark.parametrize("error, tolerance", [(0.01, 1e-6), (0.05, 0.02)])
def test_cluster_metrics_match_reference(spark, error, tolerance):
    rng = np.random.default_rng(12)
    labels = np.append(rng.choice([0, 2], 2500), 7)
    points = rng.standard_t(3, (len(labels), 2)) + labels[:, None]
    points[:800], labels[:800] = points[0], labels[0]
    rows = [(*point, label) for point, label in zip(points.tolist(), labels.tolist())]
    df = literal_table(spark, rows, "x double, y double, label int")
    actual = evaluate_clustering(df, ["x", "y"], "label", error)
    expected = reference_cluster_metrics(points, labels)
    assert actual[:2] == pytest.approx(expected[:2], abs=tolerance)
    assert actual[2:] == pytest.approx(expected[2:])
    assert evaluate_clustering(df.filter("label = 7"), ["x", "y"], "label") == (
        1,
        None,
        None,
        None,
    )
