"""Clustering quality metrics for survey responses and posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.cluster_quality import evaluate_clustering
from moodmill.operators.staging import literal_table
from moodmill.plans.posts import clusters as post_clusters
from moodmill.plans.questionnaire import clusters as response_clusters
from moodmill.plans.questionnaire.preparation import scored_responses
from moodmill.session import run_concurrently

SCHEMA = (
    "clustering string, n_points bigint, silhouette double, calinski_harabasz double, "
    "davies_bouldin double"
)


def cluster_quality_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ``optimized_cluster`` assignments of responses and posts with three metrics.

    Higher is better for silhouette and Calinski-Harabasz, lower for Davies-Bouldin.
    """

    def evaluate_response_clusters() -> tuple:
        clustered = response_clusters.recluster(scored_responses(spark, data_dir))
        features = response_clusters.STANDARD_FEATURES
        return "survey", *evaluate_clustering(clustered, features, "optimized_cluster")

    def evaluate_post_clusters() -> tuple:
        clustered = post_clusters.clustered_posts(spark, data_dir)
        features = post_clusters.STANDARD_FEATURES
        return "posts", *evaluate_clustering(clustered, features, "optimized_cluster")

    return literal_table(
        spark,
        run_concurrently(spark, [evaluate_response_clusters, evaluate_post_clusters]),
        SCHEMA,
    )
