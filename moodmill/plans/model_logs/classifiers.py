"""Evaluation of logged screening scores against the posts' labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.operators import evaluation
from moodmill.plans.posts.preparation import CLASS_LABELS, class_label
from moodmill.sources.tables import read_table


def read_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join non-null scores to posts with a valid class label, deduplicating retried rows."""
    labels_df = (
        read_table(spark, data_dir, "posts")
        .filter(col("class").isin(*CLASS_LABELS))
        .select("post_id", class_label().alias("actual"))
    )
    scores_df = (
        read_table(spark, data_dir, "post_scores").dropna(subset="score").distinct()
    )
    return scores_df.join(labels_df, "post_id")


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC per model; flag the best by F1."""
    metrics_df = evaluation.binary_metrics(
        read_logged_predictions(spark, data_dir), ["model"]
    )
    return evaluation.flag_best_model(metrics_df, "f1")


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full confusion matrix. Scores above 0.5 are classified as at risk."""
    return evaluation.confusion_matrix(
        read_logged_predictions(spark, data_dir), ["model"]
    )


def classifier_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stability of each model's F1 and ROC AUC across validation folds."""
    fold_metrics_df = evaluation.binary_metrics(
        read_logged_predictions(spark, data_dir), ["model", "fold"]
    )
    return evaluation.summarize_folds(fold_metrics_df, ["f1", "auc"])


def classifier_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per model and fold using sketches, for very large logs."""
    return evaluation.approximate_auc(
        read_logged_predictions(spark, data_dir), ["model", "fold"]
    )
