"""Prepare raw questionnaire responses: impute, validate, score and standardise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.numeric import any_above, band, missing_count
from moodmill.functions.sql import added
from moodmill.operators.imputation import (
    fill_by_group_mean,
    fill_by_regression,
    fill_constant,
)
from moodmill.operators.moments import (
    apply_scaling,
    parse_scaler_stats,
    build_scaler_stats_sql,
)
from moodmill.operators.staging import materialize, repartition_if_small
from moodmill.sources.schemas import PHQ9_ITEMS
from moodmill.sources.tables import read_table
from moodmill.sources.workspace import Workspace

PREPARED_TABLE = "prepared_survey"

# Scoring rules of the nine-item depression questionnaire (PHQ-9).
MAX_ITEM_SCORE = 3
MAX_TOTAL_SCORE = 27
MISSING_ITEMS_THRESHOLD = 3
CORE_ITEMS = ("phq1", "phq2", "phq9")
SEVERITY_EDGES = (5, 10, 15)
SEVERITY_LEVELS = ("normal", "mild", "moderate", "severe")

SCORES = ("phq9_total", "core_symptoms_score", "symptom_count", "depression_severity")
STANDARDIZED_COLUMNS = (*PHQ9_ITEMS, "phq9_total", "core_symptoms_score")


def screen_responses(
    responses: DataFrame, item_means: DataFrame | None = None
) -> DataFrame:
    """Impute missing items, score each response and add a validation ``status``.

    Missing items are imputed with the mean for the respondent's sex, taken from ``item_means``
    or else computed from ``responses``. If ``sex`` is null, all nine items are set to 0.
    The status is ``too_sparse`` with three or more missing items, ``out_of_range`` if any item
    exceeds 3 after imputation, and otherwise ``accepted``. The item check also bounds the total
    at 27. No lower bound is enforced.
    """
    flagged = responses.withColumn(
        "missing_count", missing_count(PHQ9_ITEMS)
    ).selectExpr("*", "missing_count > 0 AS missing_flag")
    if "sex" in responses.columns:
        imputed = fill_by_group_mean(
            flagged, PHQ9_ITEMS, "sex", item_means, zero_without_key=True
        )
    else:
        imputed = fill_constant(flagged, PHQ9_ITEMS)
    out_of_range_sql = " OR ".join(f"{item} > {MAX_ITEM_SCORE}" for item in PHQ9_ITEMS)
    return imputed.selectExpr(
        "*",
        f"""CASE WHEN missing_count >= {MISSING_ITEMS_THRESHOLD} THEN 'too_sparse'
                 WHEN {out_of_range_sql} THEN 'out_of_range'
                 ELSE 'accepted' END AS status""",
        f"{added(PHQ9_ITEMS)} AS phq9_total",
        f"{added(CORE_ITEMS)} AS core_symptoms_score",
        f"{added(f'int({item} > 0)' for item in PHQ9_ITEMS)} AS symptom_count",
    ).withColumn(
        "depression_severity", band("phq9_total", SEVERITY_EDGES, SEVERITY_LEVELS)
    )


def filter_accepted_responses(screened: DataFrame) -> DataFrame:
    """Return the accepted responses without the ``status`` column."""
    return screened.filter("status = 'accepted'").drop("status")


def audit_responses(screened: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Return one row of screening audit metrics, plus any SQL ``extra_aggregates``."""
    accepted_total_sql = "if(status = 'accepted', phq9_total, NULL)"
    is_zeroed_sql = "sex IS NULL" if "sex" in screened.columns else "false"
    return screened.selectExpr(
        "count(*) AS input_rows",
        "100 * avg(int(missing_flag)) AS missing_percent",
        "count_if(status = 'too_sparse') AS dropped_sparse",
        "count_if(status = 'out_of_range') AS dropped_out_of_range",
        "count_if(status = 'accepted') AS kept_rows",
        f"count_if(status = 'accepted' AND {is_zeroed_sql}) AS zeroed_rows",
        f"avg({accepted_total_sql}) AS total_mean",
        f"stddev_samp({accepted_total_sql}) AS total_std",
        *extra_aggregates,
    )


def publish_prepared_responses(
    responses: DataFrame, workspace: Workspace, file_format: str = "parquet"
) -> DataFrame:
    """Publish the prepared table and ``response_audit``, and return the prepared table."""
    screened = screen_responses(responses)
    scaler_stats_sql = build_scaler_stats_sql(
        STANDARDIZED_COLUMNS, "status = 'accepted'"
    )
    audit = materialize(audit_responses(screened, f"{scaler_stats_sql} AS moments"))
    scaler_stats = parse_scaler_stats(STANDARDIZED_COLUMNS, audit.first().moments)
    tables = {
        PREPARED_TABLE: apply_scaling(
            repartition_if_small(filter_accepted_responses(screened), "response_id"),
            scaler_stats,
        ),
        "response_audit": audit.drop("moments"),
    }
    return workspace.publish_all(tables, file_format)[PREPARED_TABLE]


def scored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prepared responses for reports, skipping standardisation to avoid an extra scan."""
    return filter_accepted_responses(
        screen_responses(read_table(spark, data_dir, "survey_responses"))
    )


def survey_prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish all accepted questionnaire responses with their scores.

    Raw columns are retained, with missing items imputed. The items, the total and the core score
    also each get a ``_scaled`` column with mean 0 and standard deviation 1.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    return publish_prepared_responses(
        responses, Workspace(spark, output_dir), file_format
    )


def survey_prepare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing rate, dropped rows by reason, and score statistics for accepted rows."""
    return audit_responses(
        screen_responses(read_table(spark, data_dir, "survey_responses"))
    )


def survey_group_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing items with the mean by sex, treating null sex as its own group.

    Unlike ``survey_prepare``, this never overwrites an answer or drops a response.
    """
    responses = read_table(spark, data_dir, "survey_responses").select(
        "response_id",
        "sex",
        *PHQ9_ITEMS,
        missing_count(PHQ9_ITEMS).alias("filled_items"),
    )
    return fill_by_group_mean(responses, PHQ9_ITEMS, "sex")


def survey_iterative_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop out-of-range responses and impute missing items by regression on the other items."""
    responses = (
        read_table(spark, data_dir, "survey_responses")
        .filter(~any_above(PHQ9_ITEMS, MAX_ITEM_SCORE))
        .select(
            "response_id", *PHQ9_ITEMS, missing_count(PHQ9_ITEMS).alias("filled_items")
        )
    )
    return fill_by_regression(responses, PHQ9_ITEMS)
