"""Profiles of the unfiltered raw sources, including duplicates and invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodmill.functions.numeric import sum_columns
from moodmill.operators.profiling import (
    approximate_percentiles,
    unpivot_categories,
    reindex_by_key,
    describe,
    unpivot_measures,
    null_counts,
    value_counts,
)
from moodmill.sources.schemas import DAILY_QUESTIONS, PHQ9_ITEMS
from moodmill.sources.tables import read_table

MAIN_MEASURES = ("raw_total", "happiness_score", "age", "phq_day")
PERCENTILES = (25, 50, 75, 95)

# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts below 1%.
USER_SKETCH_BITS = 14


def _read_raw_measures(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    """Read the given response measures and the raw post text lengths in long format."""
    responses = read_table(spark, data_dir, "survey_responses")
    lengths = read_table(spark, data_dir, "posts").selectExpr(
        "length(text) AS text_length"
    )
    values = unpivot_measures(
        responses.withColumn("raw_total", sum_columns(PHQ9_ITEMS)), measures
    )
    return values.unionByName(unpivot_measures(lengths, ["text_length"]))


def raw_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw PHQ-9 total, happiness, age, study day and text length with exact quartiles."""
    profile = describe(_read_raw_measures(spark, data_dir, MAIN_MEASURES))
    measures = [*MAIN_MEASURES, "text_length"]
    return reindex_by_key(profile, "measure", measures, ["n_values", "n_distinct"])


def source_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of every raw measure in a single pass."""
    values = _read_raw_measures(spark, data_dir, [*MAIN_MEASURES, *DAILY_QUESTIONS])
    return approximate_percentiles(values, PERCENTILES)


def source_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in both sources. Blank strings do not count as missing."""
    response_nulls, post_nulls = (
        null_counts(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("survey_responses", "posts")
    )
    return response_nulls.unionByName(post_nulls)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw values of sex, period and post class by frequency to expose misspellings."""
    responses = read_table(spark, data_dir, "survey_responses")
    posts = read_table(spark, data_dir, "posts")
    values = unpivot_categories(responses, ["sex", "period_name"])
    return value_counts(values.unionByName(unpivot_categories(posts, ["class"])))


def daily_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and responses per user for each study day."""
    return (
        read_table(spark, data_dir, "survey_responses")
        .filter("phq_day IS NOT NULL")
        .groupBy("phq_day")
        .agg(
            expr("count(*) AS n_responses"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(user_id, {USER_SKETCH_BITS})) AS users"
            ),
        )
        .selectExpr("*", "try_divide(n_responses, users) AS responses_per_user")
    )
