"""Prepare raw posts: validate rows, clean and truncate text, and balance the classes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from moodmill.functions.numeric import encode
from moodmill.functions.sql import sql_literal
from moodmill.functions.text import has_text
from moodmill.operators.profiling import describe, unpivot_measures
from moodmill.operators.sampling import add_oversampling_counts, repeat_rows
from moodmill.operators.segmentation import Segmenter
from moodmill.operators.staging import materialize, materialize_as_parquet
from moodmill.plans.posts.text import (
    KEYWORD_COLUMNS,
    LEXICON_SCORES,
    add_text_statistics,
    read_posts,
    read_segmenter,
)
from moodmill.sources.workspace import Workspace

PREPARED_TABLE = "prepared_posts"
BALANCED_TABLE = "balanced_posts"

# The two valid classes and their numeric labels.
CLASS_LABELS = {"suicide": 1, "non-suicide": 0}
LENGTH_CAP_QUANTILE = 0.95

TEXT_COLUMNS = ("text_length", *KEYWORD_COLUMNS, *LEXICON_SCORES)


def class_label() -> Column:
    """Encode ``class`` as 1 or 0, or null if it has no exact match in ``CLASS_LABELS``."""
    return encode("class", CLASS_LABELS)


def filter_labelled_posts(posts: DataFrame) -> DataFrame:
    """Filter to non-blank posts with a valid class and add ``class_label``. Does not clean text."""
    valid_posts = posts.filter(col("class").isin(*CLASS_LABELS) & has_text("text"))
    return valid_posts.withColumn("class_label", class_label())


def described_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid post with text statistics, without truncation or class balancing.

    Scans the posts once, and Spark prunes any statistics that a report does not use.
    """
    return add_text_statistics(
        filter_labelled_posts(read_posts(spark, data_dir)),
        read_segmenter(spark, data_dir),
    )


def screen_posts(posts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Add text statistics and a validation ``status``: ``kept`` or the first rejection reason."""
    status = (
        when(expr("text IS NULL OR class IS NULL"), "null")
        .when(~has_text("text"), "blank")
        .when(class_label().isNull(), "unknown_class")
        .otherwise("kept")
    )
    screened = posts.withColumns({"status": status, "class_label": class_label()})
    return add_text_statistics(screened, segmenter).drop("text", "class", "tokens")


def length_cap(screened: DataFrame) -> int | None:
    """Return the floored 95th percentile of cleaned text length, including unknown-class posts."""
    lengths = unpivot_measures(
        screened.filter("status IN ('kept', 'unknown_class')"), ["text_length"]
    )
    summary = describe(lengths, {"cap": LENGTH_CAP_QUANTILE}).select("cap").first()
    return summary and math.floor(round(summary.cap, 6))


def audit_posts(screened: DataFrame, max_length: int | None) -> DataFrame:
    """Return a single-row audit of status counts, truncation and statistics for valid posts."""
    length_sql = "if(status = 'kept', text_length, NULL)"
    keyword_count_sql = "if(status = 'kept', suicide_keyword_count, NULL)"
    return screened.selectExpr(
        "count(*) AS input_rows",
        "count_if(status = 'null') AS dropped_null",
        "count_if(status = 'blank') AS dropped_blank",
        "count_if(status = 'unknown_class') AS dropped_unknown_class",
        "count_if(status = 'kept') AS kept_rows",
        f"int({sql_literal(max_length)}) AS length_cap",
        f"count_if({length_sql} > {sql_literal(max_length)}) AS truncated_rows",
        f"avg({length_sql}) AS length_mean",
        f"stddev_samp({length_sql}) AS length_std",
        f"avg({keyword_count_sql}) AS keywords_mean",
        f"stddev_samp({keyword_count_sql}) AS keywords_std",
    )


def publish_prepared_posts(
    posts: DataFrame,
    segmenter: Segmenter,
    workspace: Workspace,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the prepared and class-balanced post tables, and return the prepared table.

    The prepared table has one row per valid post, and ``copies`` is that post's row count in the
    balanced table. ``normalized_text`` is truncated to the length cap; all statistics use the
    full ``clean_text``. ``post_audit`` reports dropped row counts, and ``post_class_counts``
    reports class sizes before and after balancing.
    """
    screened = materialize_as_parquet(screen_posts(posts, segmenter))
    max_length = length_cap(screened)
    valid_posts = screened.filter("status = 'kept'").selectExpr(
        "post_id",
        "class_label",
        "clean_text",
        f"left(clean_text, {max_length or 0}) AS normalized_text",
        f"text_length > {max_length or 0} AS text_truncated",
        *TEXT_COLUMNS,
    )
    with_copy_counts = add_oversampling_counts(valid_posts, "post_id", "class_label")
    prepared = workspace.publish(PREPARED_TABLE, with_copy_counts, file_format)
    class_counts = prepared.groupBy("class_label").agg(
        expr("count(*) AS before_balancing"), expr("sum(copies) AS after_balancing")
    )
    workspace.publish_all(
        {
            BALANCED_TABLE: repeat_rows(prepared, "copies").drop("copies"),
            "post_audit": audit_posts(screened, max_length),
            "post_class_counts": class_counts,
        },
        file_format,
    )
    return prepared


def posts_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish ``prepared_posts`` and ``balanced_posts`` from the raw posts."""
    posts = read_posts(spark, data_dir)
    segmenter = read_segmenter(spark, data_dir)
    return publish_prepared_posts(
        posts, segmenter, Workspace(spark, output_dir), file_format
    )


def posts_prepare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw posts: dropped rows by reason, the length cap and valid-post statistics."""
    screened = screen_posts(
        read_posts(spark, data_dir), read_segmenter(spark, data_dir)
    )
    post_stats = materialize(
        screened.select("status", "text_length", "suicide_keyword_count")
    )
    return audit_posts(post_stats, length_cap(post_stats))
