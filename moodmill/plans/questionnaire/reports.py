"""Distributions, symptom patterns and trends of the prepared questionnaire.

Repeated submissions are not deduplicated. Each dashboard report has two entry points: one
takes a prepared DataFrame, and the other reads from a data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from moodmill.functions.numeric import band, encode, map_labels, floor_with_tolerance
from moodmill.functions.sql import nan_to_null
from moodmill.operators.moments import cooccurrence_matrix, correlation_matrix
from moodmill.operators.ordering import moving_mean
from moodmill.operators.profiling import add_share
from moodmill.operators.staging import materialize
from moodmill.plans.labels import SEX_LABELS
from moodmill.plans.questionnaire.preparation import (
    MAX_TOTAL_SCORE,
    SEVERITY_LEVELS,
    scored_responses,
)
from moodmill.sources.schemas import PHQ9_ITEMS

# The five bands of the score chart; edges are inclusive upper bounds.
DISPLAY_EDGES = (4, 9, 14, 19)
DISPLAY_BANDS = ("none", "mild", "moderate", "moderately_severe", "severe")

TREND_WINDOW_SIZE = 30


def count_scores(prepared: DataFrame) -> DataFrame:
    """Count responses per integer total (0-27). Other totals count only in ``all_responses``."""
    rounded_sql = "rint(phq9_total)"
    is_valid_score_sql = f"abs(phq9_total - {rounded_sql}) <= 1e-9 AND {rounded_sql} BETWEEN 0 AND {MAX_TOTAL_SCORE}"
    counts = prepared.groupBy(
        expr(f"if({is_valid_score_sql}, int({rounded_sql}), -1) AS score")
    ).count()
    return (
        counts.selectExpr(
            "map_from_entries(collect_list(struct(score, count))) AS counts",
            "coalesce(sum(count), 0) AS all_responses",
        )
        .selectExpr("*", f"explode(sequence(0, {MAX_TOTAL_SCORE})) AS score")
        .select(
            "score",
            expr("coalesce(try_element_at(counts, score), 0L) AS n_responses"),
            band("score", DISPLAY_EDGES, DISPLAY_BANDS, upper_closed=True).alias(
                "band"
            ),
            "all_responses",
        )
    )


def summarize_severity_levels(prepared: DataFrame) -> DataFrame:
    """Compute the response count, share and mean scores for each observed severity level."""
    severity_ranks = {
        level: rank for rank, level in enumerate(SEVERITY_LEVELS, start=1)
    }
    return (
        prepared.groupBy("depression_severity")
        .agg(
            expr("count(*) AS n_responses"),
            expr("avg(phq9_total) AS total_mean"),
            expr("avg(core_symptoms_score) AS core_mean"),
        )
        .select(
            "depression_severity",
            encode("depression_severity", severity_ranks).alias("severity_order"),
            "n_responses",
            expr("n_responses / sum(n_responses) OVER () AS share"),
            "total_mean",
            "core_mean",
        )
    )


def trend_by_day(prepared: DataFrame) -> DataFrame:
    """Compute the mean total per study day and its moving average over 30 days with responses."""
    daily_stats = (
        prepared.filter("phq_day IS NOT NULL")
        .groupBy("phq_day")
        .agg(expr("count(*) AS n_responses"), expr("avg(phq9_total) AS total_mean"))
    )
    smoothed = moving_mean(
        materialize(daily_stats), [], ["phq_day"], "total_mean", TREND_WINDOW_SIZE
    )
    return smoothed.drop("position")


def trend_by_user(prepared: DataFrame, user_id: int | None = None) -> DataFrame:
    """Compute a 30-response moving average of the total per user, or only for ``user_id``."""
    user_filter = (
        col("user_id").isNotNull() if user_id is None else col("user_id") == user_id
    )
    responses = prepared.filter(user_filter).select(
        "response_id", "user_id", "phq_day", "phq9_total"
    )
    order_by = [asc_nulls_last("phq_day"), "response_id"]
    return moving_mean(
        responses, ["user_id"], order_by, "phq9_total", TREND_WINDOW_SIZE
    ).selectExpr(
        "response_id",
        "user_id",
        "phq_day",
        "position AS response_no",
        "phq9_total",
        "moving_mean",
    )


def mean_total_by_sex(prepared: DataFrame) -> DataFrame:
    """Return the mean total score and display label for each non-null sex."""
    return (
        prepared.filter("sex IS NOT NULL")
        .groupBy("sex")
        .agg(expr("count(*) AS n_responses"), expr("avg(phq9_total) AS total_mean"))
        .select(
            "sex",
            map_labels("sex", SEX_LABELS).alias("label"),
            "n_responses",
            "total_mean",
        )
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per total score from 0 to 27, with the five display bands."""
    return count_scores(scored_responses(spark, data_dir))


def severity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of responses across the four severity levels."""
    return summarize_severity_levels(scored_responses(spark, data_dir))


def symptom_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the nine symptom items."""
    return correlation_matrix(scored_responses(spark, data_dir), PHQ9_ITEMS)


def symptom_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symptom co-occurrence matrix; the diagonal holds each symptom's prevalence."""
    return cooccurrence_matrix(scored_responses(spark, data_dir), PHQ9_ITEMS)


def symptom_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exact symptom combinations (at most 512), such as ``phq1+phq4``, by frequency."""
    symptoms_sql = ", ".join(f"if({item} > 0, '{item}', NULL)" for item in PHQ9_ITEMS)
    return (
        scored_responses(spark, data_dir)
        .groupBy(expr(f"concat_ws('+', {symptoms_sql}) AS pattern"), "symptom_count")
        .agg(
            expr("count(*) AS n_responses"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("avg(phq9_total) AS total_mean"),
        )
        .selectExpr(
            "pattern",
            "symptom_count",
            "n_responses",
            "n_users",
            "n_responses / sum(n_responses) OVER () AS share",
            "total_mean",
            "row_number() OVER (ORDER BY n_responses DESC, pattern) AS pattern_rank",
        )
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean total score by study day, with a 30-point moving average."""
    return trend_by_day(scored_responses(spark, data_dir))


def user_trend(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Report totals by study day for one or all users, with a 30-response moving average."""
    return trend_by_user(scored_responses(spark, data_dir), user_id)


def total_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean total score by sex, without normalising the ``sex`` values."""
    return mean_total_by_sex(scored_responses(spark, data_dir))


def severity_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down severity by sex and age decade; shares sum to 1 within each group."""
    severity_stats = (
        scored_responses(spark, data_dir)
        .filter(f"sex IS NOT NULL AND {nan_to_null('age')} IS NOT NULL")
        .withColumn("age_decade", expr("try_multiply(floor(age / 10), 10)"))
        .groupBy("sex", "age_decade", "depression_severity")
        .agg(
            expr("count(*) AS n_responses"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("avg(phq9_total) AS total_mean"),
        )
    )
    group_total_sql = "sum(n_responses) OVER (PARTITION BY sex, age_decade)"
    return severity_stats.selectExpr("*", f"n_responses / {group_total_sql} AS share")


def happiness_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by floored happiness and total score, so scatter plots scale to any size."""
    points = (
        scored_responses(spark, data_dir)
        .filter(f"{nan_to_null('happiness_score')} IS NOT NULL")
        .groupBy(
            floor_with_tolerance("happiness_score").alias("happiness"),
            floor_with_tolerance("phq9_total").alias("total"),
        )
        .agg(expr("count(*) AS n_responses"))
    )
    return add_share(materialize(points), ["happiness"], "n_responses")
