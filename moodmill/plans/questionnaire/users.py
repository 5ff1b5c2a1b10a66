"""Per-user variation in raw answers, with no imputation or screening applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from moodmill.functions.numeric import sum_columns
from moodmill.functions.sql import nan_to_null
from moodmill.operators.ordering import first_per_key
from moodmill.sources.schemas import PHQ9_ITEMS
from moodmill.sources.tables import read_table

PREVIEW_USERS = 5


def get_first_response_scores(responses: DataFrame) -> DataFrame:
    """Return the non-missing scores, if any, of each user's first response by ``response_id``."""
    # Adding 0 normalises -0.0 to 0.0, so the two are not counted as distinct values.
    scores_sql = ", ".join(f"{nan_to_null(item)} + 0D" for item in PHQ9_ITEMS)
    return (
        first_per_key(responses, "user_id", "response_id", PHQ9_ITEMS)
        .selectExpr(
            "user_id", "response_id", f"array_compact(array({scores_sql})) AS scores"
        )
        .filter("size(scores) > 0")
        .selectExpr(
            "*",
            "size(scores) AS n_scores",
            "size(array_distinct(scores)) AS n_distinct",
            "array_min(scores) AS min_score",
            "array_max(scores) AS max_score",
        )
        .selectExpr("*", "n_distinct > 1 AS changed")
    )


def user_first_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's first item scores, and flag the first five users for a preview."""
    responses = read_table(spark, data_dir, "survey_responses")
    preview_cutoff = (
        first_per_key(responses, "user_id", "response_id", [])
        .orderBy("response_id")
        .limit(PREVIEW_USERS)
        .agg(F.max("response_id"))
    )
    is_in_preview = col("response_id") <= preview_cutoff.scalar()
    return get_first_response_scores(responses).withColumn(
        "among_first_five", is_in_preview
    )


def user_variation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of item score variation within users' first responses."""
    return get_first_response_scores(
        read_table(spark, data_dir, "survey_responses")
    ).selectExpr(
        "count(*) AS users",
        "avg(n_distinct) AS mean_distinct",
        "100 * avg(int(changed)) AS changed_percent",
    )


def user_total_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw totals of each user with multiple responses, and flag any change."""
    return (
        read_table(spark, data_dir, "survey_responses")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", sum_columns(PHQ9_ITEMS).alias("total"))
        .count()
        .groupBy("user_id")
        .agg(
            expr("sum(count) AS n_responses"),
            expr("sort_array(collect_list(total)) totals"),
        )
        .filter("n_responses > 1")
        .selectExpr("*", "size(totals) AS n_distinct", "size(totals) > 1 AS changed")
    )
