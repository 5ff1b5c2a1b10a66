"""Streaming jobs for posts and uploaded post exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodmill.functions.text import has_text
from moodmill.operators.segmentation import Segmenter
from moodmill.operators.staging import materialize, repartition_if_small
from moodmill.plans.posts.preparation import TEXT_COLUMNS, class_label
from moodmill.plans.posts.text import add_text_statistics, read_segmenter
from moodmill.plans.uploads.ingest import (
    parse_post_records,
    select_quarantined_records,
    stage_records,
)
from moodmill.session import run_concurrently
from moodmill.sources.schemas import POST_FIELDS
from moodmill.sources.tables import stream_table
from moodmill.sources.workspace import Workspace
from moodmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    AppendTable,
    Trigger,
    UpsertTable,
    run_streams,
)

SCREENED_SCHEMA = (
    "post_id bigint, class_label int, text_length int, suicide_keyword_count int, "
    "has_suicide_keywords boolean, sentiment_score double, emotion_intensity double, "
    "first_person_ratio double, negative_word_ratio double"
)
COUNTS_SCHEMA = "batch_id bigint, n_posts bigint, dropped_without_text bigint"
ACTIVE_UPLOADS_SCHEMA = "file_name string, uploaded_at timestamp_ntz, file_id bigint"
RECORDS_SCHEMA = (
    "file_name string, record_no bigint, file_id bigint, text string, class string"
)
QUARANTINE_SCHEMA = "file_id bigint, file_name string, record_no bigint, record string"


def stream_screened_posts(
    posts: DataFrame,
    segmenter: Segmenter,
    workspace: Workspace,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Append the statistics of every post with text to ``screened_posts``, labelled or not.

    ``screening_counts`` records how many posts in each batch were dropped for missing text.
    """
    screened_table = AppendTable(workspace, "screened_posts", SCREENED_SCHEMA)
    counts_table = AppendTable(workspace, "screening_counts", COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_text_df = repartition_if_small(batch_df, "post_id").filter(
            has_text("text")
        )
        stats_df = add_text_statistics(
            with_text_df.withColumn("class_label", class_label()), segmenter
        )
        screened_table.append(
            batch_id, stats_df.select("post_id", "class_label", *TEXT_COLUMNS)
        )
        counts_df = batch_df.withColumn("has_text", has_text("text")).selectExpr(
            f"{batch_id}L AS batch_id",
            "count(*) AS n_posts",
            "count(*) - count_if(has_text) AS dropped_without_text",
        )
        counts_table.append(batch_id, counts_df)

    run_streams(
        {"screened_posts": posts.writeStream.foreachBatch(process_batch)},
        workspace,
        trigger,
    )
    return screened_table.read()


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per ``file_name``, breaking ties by the highest ``file_id``."""
    latest_upload = expr("max(struct(uploaded_at, file_id)) AS newest")
    return (
        uploads.groupBy("file_name").agg(latest_upload).select("file_name", "newest.*")
    )


def stream_upload_upserts(
    uploads: DataFrame, workspace: Workspace, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> DataFrame:
    """Upsert the records of the latest upload per file name into ``current_posts``.

    ``uploads_in_force`` tracks the active uploads, so an older upload that arrives late is skipped
    without being parsed. Overlong records from applied uploads go to ``upload_quarantine``.
    """
    uploads_table = UpsertTable(
        workspace, "uploads_in_force", ACTIVE_UPLOADS_SCHEMA, "file_name"
    )
    posts_table = UpsertTable(workspace, "current_posts", RECORDS_SCHEMA, "file_name")
    quarantine_table = AppendTable(workspace, "upload_quarantine", QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if uploads_table.holds(batch_id):
            return
        incoming_df = materialize(get_latest_uploads(batch_df))
        existing_df = uploads_table.read_keys(incoming_df)
        existing_df = existing_df.selectExpr(
            "file_name", "struct(uploaded_at, file_id) AS stored"
        )
        newer_uploads_df = materialize(
            incoming_df.join(existing_df, "file_name", "left")
            .filter("stored IS NULL OR struct(uploaded_at, file_id) > stored")
            .drop("stored")
        )
        records_df = parse_post_records(
            materialize(batch_df.join(newer_uploads_df, "file_id", "left_semi"))
        )
        records_df = stage_records(records_df, POST_FIELDS)
        valid_df = records_df.filter("NOT overlong").drop("overlong", "record")
        write_tasks = [
            partial(posts_table.upsert, batch_id, valid_df, cleared=newer_uploads_df),
            partial(
                quarantine_table.append,
                batch_id,
                select_quarantined_records(records_df),
            ),
        ]
        run_concurrently(batch_df.sparkSession, write_tasks)
        # Commit this last, so a batch replayed after a partial failure selects the same uploads.
        uploads_table.upsert(batch_id, newer_uploads_df)

    run_streams(
        {"current_posts": uploads.writeStream.foreachBatch(process_batch)},
        workspace,
        trigger,
    )
    return posts_table.read()


def stream_post_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming posts, screen them for risk keywords and return all posts screened so far."""
    posts = stream_table(spark, data_dir, "posts")
    segmenter = read_segmenter(spark, data_dir)
    return stream_screened_posts(posts, segmenter, Workspace(spark, output_dir))


def stream_export_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploads into a posts table, replacing a file's records when a newer upload arrives."""
    uploads = stream_table(spark, data_dir, "post_exports")
    return stream_upload_upserts(uploads, Workspace(spark, output_dir))
