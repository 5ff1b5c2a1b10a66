"""Samples, holdout sets, cross-validation folds and class weights for the prepared tables.

All sampling is deterministic, regardless of input row order or file layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators import sampling
from moodmill.operators.staging import materialize
from moodmill.plans.posts.preparation import filter_labelled_posts
from moodmill.plans.questionnaire.preparation import scored_responses
from moodmill.sources.tables import read_table

RESPONSE_SAMPLE_SIZE = 1000
POST_SAMPLE_SIZE = 15_000


def _read_post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_posts(read_table(spark, data_dir, "posts")).select(
        "post_id", "class_label"
    )


def model_input_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 responses and 15,000 posts with their targets, for plots and prototyping."""
    responses = scored_responses(spark, data_dir).selectExpr(
        "'survey' AS source", "response_id AS row_id", "phq9_total AS target"
    )
    posts = _read_post_labels(spark, data_dir).selectExpr(
        "'posts' AS source", "post_id AS row_id", "double(class_label) AS target"
    )
    return sampling.sample_rows(
        materialize(responses), "row_id", RESPONSE_SAMPLE_SIZE
    ).unionByName(sampling.sample_rows(materialize(posts), "row_id", POST_SAMPLE_SIZE))


def posts_stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of each class for testing. The risk models use the same split."""
    splits = sampling.assign_stratified_splits(
        _read_post_labels(spark, data_dir), "post_id", ["class_label"]
    )
    return splits.select("post_id", "class_label", "is_test")


def posts_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign posts to five shuffled, stratified folds. Cross-validation uses the same folds."""
    splits = sampling.assign_stratified_splits(
        _read_post_labels(spark, data_dir), "post_id", ["class_label"]
    )
    return splits.select("post_id", "class_label", "fold")


def survey_holdout_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prepared response to the train or test set and to one of five shuffled folds."""
    responses = scored_responses(spark, data_dir).select("response_id")
    return sampling.assign_stratified_splits(responses, "response_id").select(
        "response_id", "is_test", "fold"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that offset the class imbalance of the prepared posts."""
    weights = sampling.class_weights(_read_post_labels(spark, data_dir), "class_label")
    return weights.withColumnRenamed("n_rows", "n_posts")
