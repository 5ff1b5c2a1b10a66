"""Clustering quality metrics based on Euclidean distance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from moodmill.functions.sql import sql_literal, sql_literal_list, quote_identifier
from moodmill.functions.vectors import squared_distances
from moodmill.operators.batches import from_matrix, to_matrix
from moodmill.operators.clustering import draw_points, weighted_points
from moodmill.operators.staging import repartition_if_small
from moodmill.session import run_concurrently, ship_library

SILHOUETTE_ERROR = 0.02
# The standard error is estimated from N_PARTS subsamples of the anchors, and STANDARD_ERRORS
# times that estimate must be within the tolerance.
N_PARTS = 8
STANDARD_ERRORS = 5
POINTS_PER_BATCH = 32


class ClusterMetrics(NamedTuple):
    """Quality metrics for one clustering. Undefined metrics are ``None``."""

    n_points: int
    silhouette: float | None = None
    calinski_harabasz: float | None = None
    davies_bouldin: float | None = None


def evaluate_clustering(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    tolerance: float = SILHOUETTE_ERROR,
) -> ClusterMetrics:
    """Compute exact Calinski-Harabasz and Davies-Bouldin, and the silhouette within ``tolerance``."""
    weighted_df = weighted_points(df, columns, label_col)
    mean_exprs = (
        f"sum(weight * {quote_identifier(name)}) / sum(weight)" for name in columns
    )
    centroid = expr(f"array({', '.join(mean_exprs)})")
    clusters = sorted(
        weighted_df.groupBy(label_col).agg(F.sum("weight"), centroid).collect()
    )
    if len(clusters) < 2:
        return ClusterMetrics(sum(size for _, size, _ in clusters))
    labels, sizes, centroids = map(np.array, zip(*clusters))

    points_df = (
        weighted_df.withColumn("_distances", squared_distances(columns, centroids))
        .selectExpr(
            "*",
            f"int(array_position(array({sql_literal_list(labels)}), {label_col})) - 1 AS _cluster",
        )
        .selectExpr(
            "_cluster AS cluster",
            "weight",
            "point",
            "sqrt(_distances[_cluster]) radius",
        )
    )
    dispersion_df = points_df.groupBy("cluster").agg(
        expr("sum(weight * radius) / sum(weight)"),
        expr("if(count(*) > 1, sum(weight * radius * radius), 0D)"),
    )
    _, radii, sums_of_squares = map(np.array, zip(*sorted(dispersion_df.collect())))

    n_points = int(sizes.sum())
    k = len(sizes)
    within_ss = sums_of_squares.sum()
    between_ss = sizes @ np.square(centroids - sizes @ centroids / n_points).sum(axis=1)
    centroid_distances = np.linalg.norm(
        centroids[:, None] - centroids, axis=2
    ) + np.diag([np.inf] * k)
    return ClusterMetrics(
        n_points,
        _compute_silhouette(points_df, sizes, radii, len(columns), tolerance),
        (
            float(between_ss / (k - 1) / (within_ss / (n_points - k)))
            if within_ss > 0
            else None
        ),
        (
            float((np.add.outer(radii, radii) / centroid_distances).max(axis=1).mean())
            if centroid_distances.all()
            else None
        ),
    )


def _compute_silhouette(
    points_df: DataFrame,
    sizes: np.ndarray,
    radii: np.ndarray,
    n_features: int,
    tolerance: float,
) -> float:
    """Estimate the mean silhouette, approximating each cluster by a weighted sample of anchors.

    MLlib's evaluator supports squared but not plain Euclidean distance. The error of a mean of
    ``n`` samples is at most about ``1 / sqrt(n)``, which sets the initial anchor count. The count
    doubles until the standard error across anchor subsamples confirms the tolerance is met.
    """
    n_anchors = math.ceil(tolerance**-2)
    while True:
        estimate, *subsample_estimates = _estimate_silhouette(
            points_df, sizes, radii, n_features, n_anchors
        )
        if (
            STANDARD_ERRORS * np.std(subsample_estimates, ddof=1) / math.sqrt(N_PARTS)
            <= tolerance
        ):
            return estimate
        n_anchors *= 2


def _estimate_silhouette(
    points_df: DataFrame,
    sizes: np.ndarray,
    radii: np.ndarray,
    n_features: int,
    n_anchors: int,
) -> Sequence[float]:
    """Return the silhouette estimate from all anchors, followed by one per subsample.

    Importance sampling favors high-weight and outlying points, which contribute most to a mean
    distance. Anchors sampled with certainty are included in every subsample.
    """
    spark = points_df.sparkSession

    def sample_anchors(cluster: int) -> tuple[np.ndarray, np.ndarray]:
        cluster_df = points_df.filter(f"cluster = {cluster}")
        importance = f"weight * (radius + {sql_literal(radii[cluster] + 1e-12)})"
        samples, weights, is_certain = draw_points(
            cluster_df, n_features, n_anchors, importance
        )
        subsample_factors = N_PARTS * np.eye(N_PARTS)[np.arange(len(samples)) % N_PARTS]
        subsample_factors[is_certain] = 1
        anchor_weights = np.column_stack(
            [weights, weights[:, None] * subsample_factors]
        )
        return samples, anchor_weights / anchor_weights.sum(axis=0)

    ship_library(spark)
    anchors = spark.sparkContext.broadcast(
        run_concurrently(
            spark, [partial(sample_anchors, cluster) for cluster in range(len(sizes))]
        )
    )

    @arrow_udf("array<double>")
    def compute_silhouettes(cluster: pa.Array, point: pa.Array) -> pa.Array:
        cluster_ids = np.asarray(cluster)
        rows = np.arange(len(cluster))
        matrix = to_matrix(point, n_features)
        means = np.stack(
            [_mean_distances(matrix, *anchor) for anchor in anchors.value], axis=1
        )
        cluster_size = sizes[cluster_ids, None]
        intra_distance = (
            means[rows, cluster_ids] * cluster_size / np.maximum(cluster_size - 1, 1)
        )
        means[rows, cluster_ids] = np.inf
        inter_distance = means.min(axis=1)
        max_distance = np.maximum(np.maximum(intra_distance, inter_distance), 1e-300)
        return from_matrix(
            np.where(
                cluster_size > 1, (inter_distance - intra_distance) / max_distance, 0
            )
        )

    scored_df = repartition_if_small(points_df, "point").withColumn(
        "silhouettes", compute_silhouettes("cluster", "point")
    )
    mean_exprs = (
        f"sum(weight * silhouettes[{i}]) / sum(weight)" for i in range(N_PARTS + 1)
    )
    return scored_df.selectExpr(*mean_exprs).first()


def _mean_distances(
    points: np.ndarray, anchors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    means = []
    anchor_sq_norms = np.square(anchors).sum(axis=1)
    for batch in np.array_split(points, len(points) // POINTS_PER_BATCH + 1):
        sq_distances = (
            np.square(batch).sum(axis=1)[:, None]
            + anchor_sq_norms
            - 2 * batch @ anchors.T
        )
        means.append(np.sqrt(np.maximum(sq_distances, 0)) @ weights)
    return np.concatenate(means)
