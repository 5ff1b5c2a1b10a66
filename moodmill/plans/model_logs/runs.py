"""Reports on the per-fold scores that training runs logged as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, posexplode

from moodmill.functions.fields import parse_number_list
from moodmill.operators.evaluation import BASELINE
from moodmill.operators.skew import join_lookup
from moodmill.operators.staging import materialize
from moodmill.sources.tables import read_table

TIE_TOLERANCE = 1e-9


def fold_scores_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each report's F1 scores into one row per fold. Malformed lists produce no rows."""
    return (
        read_table(spark, data_dir, "fold_reports")
        .select("*", posexplode(parse_number_list("f1_scores")).alias("position", "f1"))
        .selectExpr("report_id", "position + 1 AS fold", "run_id", "model", "f1")
    )


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report with the highest mean F1 in each run, excluding the baseline.

    Means within floating-point tolerance are tied, and ties go to the lowest ``report_id``.
    """
    candidates_df = materialize(
        fold_scores_unpack(spark, data_dir)
        .filter(f"model != '{BASELINE}' AND f1 IS NOT NULL")
        .groupBy("run_id", "report_id", "model")
        .agg(
            expr("int(count(*)) AS n_folds"),
            expr("avg(f1) AS f1_mean"),
            expr("stddev_pop(f1) AS f1_std"),
        )
    )
    max_f1_df = candidates_df.groupBy("run_id").agg(expr("max(f1_mean) AS highest"))
    return (
        join_lookup(candidates_df, max_f1_df, ["run_id"])
        .filter(f"f1_mean >= highest - {TIE_TOLERANCE}")
        .groupBy("run_id")
        .agg(expr("min(struct(report_id, model, n_folds, f1_mean, f1_std)) AS best"))
        .select("run_id", "best.*")
    )
