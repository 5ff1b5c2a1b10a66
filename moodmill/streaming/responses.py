"""Streaming jobs for questionnaire responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, desc, desc_nulls_last, expr

from moodmill.functions.numeric import sum_columns
from moodmill.functions.sql import nan_to_null
from moodmill.operators.imputation import compute_group_means
from moodmill.operators.ordering import top_n_per_group
from moodmill.operators.staging import materialize
from moodmill.plans.questionnaire.preparation import SCORES, screen_responses
from moodmill.sources.schemas import PHQ9_ITEMS
from moodmill.sources.tables import read_table, stream_table
from moodmill.sources.workspace import Workspace
from moodmill.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    AppendTable,
    Trigger,
    UpsertTable,
    run_streams,
)

MAX_RECENT_RESPONSES = 30

SCREENING_RESULT_SCHEMA = "response_id bigint, status string, missing_count int"
SCORED_SCHEMA = (
    f"{SCREENING_RESULT_SCHEMA}, phq9_total double, core_symptoms_score double, symptom_count int, "
    "depression_severity string"
)
DAILY_SCHEMA = (
    "answer_date date, n_responses bigint, late_responses bigint, raw_total_mean double, "
    "happiness_mean double"
)
STATUS_SCHEMA = (
    "user_id bigint, n_responses bigint, latest_response_id bigint, latest_total double, "
    "recent_mean double, min_total double, max_total double, changed boolean, "
    "recent array<struct<answer_time timestamp_ntz, response_id bigint, total double>>"
)


def stream_scored_responses(
    responses: DataFrame,
    history: DataFrame,
    workspace: Workspace,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Append accepted responses to ``scored_responses`` and the rest to ``rejected_responses``.

    Missing answers are imputed with the item means of ``history``. The means are saved as
    ``item_means`` on the first run and reused, so scoring is consistent across restarts.
    Returns the union of both tables.
    """
    if workspace.current("item_means") is None:
        workspace.publish("item_means", compute_group_means(history, PHQ9_ITEMS, "sex"))
    means_df = workspace.read("item_means")
    status_columns = ["response_id", "status", "missing_count"]
    scored_table = AppendTable(workspace, "scored_responses", SCORED_SCHEMA)
    rejected_table = AppendTable(
        workspace, "rejected_responses", SCREENING_RESULT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        screened_df = materialize(
            screen_responses(batch_df, means_df).select(*status_columns, *SCORES)
        )
        scored_table.append(batch_id, screened_df.filter("status = 'accepted'"))
        rejected_table.append(
            batch_id, screened_df.filter("status != 'accepted'").select(*status_columns)
        )

    run_streams(
        {"scored_responses": responses.writeStream.foreachBatch(process_batch)},
        workspace,
        trigger,
    )
    return scored_table.read().unionByName(
        rejected_table.read(), allowMissingColumns=True
    )


def keep_daily_mood(
    responses: DataFrame, workspace: Workspace, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> DataFrame:
    """Maintain one row of averages per answer date in ``daily_mood``.

    There is no watermark, because a response may be weeks late and must still count; the state
    is one row per date. A response is late if it arrives over 24 hours after it was answered.
    """
    table = UpsertTable(
        workspace, "daily_mood", DAILY_SCHEMA, "answer_date", n_buckets=1
    )
    daily_df = (
        responses.filter("answer_time IS NOT NULL")
        .groupBy(expr("date(answer_time) AS answer_date"))
        .agg(
            expr("count(*) AS n_responses"),
            expr(
                "count_if(received_at > answer_time + INTERVAL 24 HOURS) AS late_responses"
            ),
            avg(sum_columns(PHQ9_ITEMS)).alias("raw_total_mean"),
            expr(f"avg({nan_to_null('happiness_score')}) AS happiness_mean"),
        )
    )
    # Materialize even batches that were already applied, or Spark will not commit their state.
    writer = daily_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_id, materialize(batch_df))
    )
    run_streams({"daily_mood": writer}, workspace, trigger)
    return table.read()


def merge_user_status(status_table: UpsertTable, responses: DataFrame) -> DataFrame:
    """Return updated status rows for users with new responses.

    Each row stores the user's latest 30 responses, so late arrivals can be merged in order.
    Each partition is limited to 30 rows per user before the shuffle. This keeps a hot key, such
    as a shared account, from overloading one task as it would in a stateful operator keyed by user.
    """
    incoming_df = responses.filter("user_id IS NOT NULL").select(
        "user_id", "answer_time", "response_id", sum_columns(PHQ9_ITEMS).alias("total")
    )
    existing_df = status_table.read_keys(incoming_df)
    totals_df = (
        incoming_df.selectExpr(
            "user_id", "1L AS n_responses", "total min_total", "total max_total"
        )
        .unionByName(
            existing_df.select("user_id", "n_responses", "min_total", "max_total")
        )
        .groupBy("user_id")
        .agg(
            expr("sum(n_responses) AS n_responses"),
            expr("min(min_total) AS min_total"),
            expr("max(max_total) AS max_total"),
        )
    )
    candidates_df = incoming_df.unionByName(
        existing_df.selectExpr("user_id", "inline(recent)")
    )
    newest_first = [desc_nulls_last("answer_time"), desc("response_id")]
    recent_expr = "sort_array(collect_list(struct(answer_time, response_id, total)), false) AS recent"
    recent_df = (
        top_n_per_group(
            candidates_df, ["user_id"], newest_first, MAX_RECENT_RESPONSES, "recency"
        )
        .groupBy("user_id")
        .agg(expr(recent_expr))
    )
    return totals_df.join(recent_df, "user_id").selectExpr(
        "user_id",
        "n_responses",
        "recent[0].response_id AS latest_response_id",
        "recent[0].total AS latest_total",
        "aggregate(recent.total, 0D, (sum, total) -> sum + total) / size(recent) AS recent_mean",
        "min_total",
        "max_total",
        "min_total != max_total AS changed",
        "recent",
    )


def keep_user_status(
    responses: DataFrame,
    workspace: Workspace,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    n_buckets: int | None = None,
) -> DataFrame:
    """Maintain each user's latest raw total, recent mean and range in ``user_status``.

    A batch reads and rewrites only the buckets that contain its users; see ``UpsertTable``.
    """
    table = UpsertTable(workspace, "user_status", STATUS_SCHEMA, "user_id", n_buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, merge_user_status(table, batch_df))

    run_streams(
        {"user_status": responses.writeStream.foreachBatch(process_batch)},
        workspace,
        trigger,
    )
    return table.read().drop("recent")


def stream_survey_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and score incoming responses, and return the screening result for each."""
    responses = stream_table(
        spark, data_dir, "survey_responses", ["response_id", "sex", *PHQ9_ITEMS]
    )
    history = read_table(spark, data_dir, "survey_responses")
    return stream_scored_responses(responses, history, Workspace(spark, output_dir))


def stream_daily_mood(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the daily averages of raw total and happiness."""
    columns = ["answer_time", "received_at", "happiness_score", *PHQ9_ITEMS]
    responses = stream_table(spark, data_dir, "survey_responses", columns)
    return keep_daily_mood(responses, Workspace(spark, output_dir))


def stream_user_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return each user's status, handling out-of-order responses."""
    columns = ["response_id", "user_id", "answer_time", *PHQ9_ITEMS]
    responses = stream_table(spark, data_dir, "survey_responses", columns)
    return keep_user_status(responses, Workspace(spark, output_dir))
