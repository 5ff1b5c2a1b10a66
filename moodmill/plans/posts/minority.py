"""Nearest-neighbour search and SMOTE-style oversampling for minority-class posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.neighbors import approximate_neighbors, exact_neighbors
from moodmill.operators.oversampling import N_NEIGHBORS, count_classes, synthesize
from moodmill.operators.staging import materialize
from moodmill.plans.posts.features import (
    SCALED_STATISTICS,
    build_feature_vectors,
    posts_scaled_features,
)


def filter_minority_class(posts: DataFrame) -> DataFrame:
    """Return the minority-class posts, using the positive class on a tie."""
    (class_counts,) = count_classes(posts, "class_label")
    return posts.filter(f"class_label = {class_counts.rare_label}")


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact k-NN (k=5) within the minority class on the six standardised statistics."""
    minority = filter_minority_class(posts_scaled_features(spark, data_dir))
    return exact_neighbors(minority, "post_id", SCALED_STATISTICS, N_NEIGHBORS)


def minority_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate k-NN (k=5) within the minority class on all features; distances are exact."""
    vectors, feature_space = build_feature_vectors(spark, data_dir)
    minority = materialize(filter_minority_class(vectors))
    return approximate_neighbors(
        minority, "post_id", len(feature_space.names), k=N_NEIGHBORS
    ).drop("set")


def minority_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority-class feature vectors to balance the classes."""
    vectors, feature_space = build_feature_vectors(spark, data_dir)
    return synthesize(
        materialize(vectors), "post_id", "class_label", len(feature_space.names)
    ).drop("set")
