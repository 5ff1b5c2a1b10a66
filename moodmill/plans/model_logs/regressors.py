"""Evaluation of logged estimates against the prepared questionnaire totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodmill.functions.numeric import band, floor_with_tolerance
from moodmill.operators import evaluation
from moodmill.operators.profiling import histogram
from moodmill.operators.staging import materialize
from moodmill.plans.questionnaire.preparation import scored_responses
from moodmill.sources.tables import read_table

# R-squared thresholds: at least 0.4 is a medium fit and at least 0.7 is a good fit.
FIT_EDGES = (0.4, 0.7)
FIT_TIERS = ("weak", "medium", "good")


def read_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join non-null estimates to the prepared response totals, deduplicating retried rows."""
    totals_df = scored_responses(spark, data_dir).selectExpr(
        "response_id", "phq9_total AS actual"
    )
    estimates_df = (
        read_table(spark, data_dir, "total_estimates")
        .dropna(subset="estimate")
        .distinct()
    )
    return estimates_df.join(totals_df, "response_id")


def regressor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, R-squared and fit tier per model; flag the best by R-squared."""
    metrics_df = evaluation.regression_metrics(
        read_logged_predictions(spark, data_dir), ["model"]
    ).select(
        *("model", "n_cases", "mae", "rmse", "r2"),
        band("r2", FIT_EDGES, FIT_TIERS).alias("fit_tier"),
        *("axis_min", "axis_max"),
    )
    return evaluation.flag_best_model(metrics_df, "r2")


def regressor_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's metrics across folds, with the RMSE of a mean-prediction baseline."""
    fold_metrics_df = evaluation.regression_metrics(
        read_logged_predictions(spark, data_dir), ["model", "fold"]
    )
    metrics = ["mae", "rmse", "r2"]
    summary_df = evaluation.summarize_folds(
        evaluation.add_baseline_rmse(fold_metrics_df, "model"),
        [*metrics, "baseline_rmse"],
    )
    stat_columns = [
        f"{metric}_{stat}" for metric in metrics for stat in ("mean", "std")
    ]
    return summary_df.select("model", "n_folds", *stat_columns, "baseline_rmse_mean")


def residual_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's residuals to reveal bias and outliers."""
    return evaluation.summarize_residuals(
        read_logged_predictions(spark, data_dir), ["model"]
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's residuals in 20 equal-width bins."""
    residuals_df = evaluation.add_residual(
        read_logged_predictions(spark, data_dir)
    ).select("model", "residual")
    return histogram(materialize(residuals_df), ["model"], "residual")


def estimate_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case count and mean residual per model, floored estimate and floored total.

    These aggregates feed two scatter plots at any data size: estimate vs. total, and
    residual vs. estimate.
    """
    return (
        evaluation.add_residual(read_logged_predictions(spark, data_dir))
        .withColumns(
            {
                "estimate": floor_with_tolerance("estimate"),
                "total": floor_with_tolerance("actual"),
            }
        )
        .groupBy("model", "estimate", "total")
        .agg(expr("count(*) AS n_cases"), expr("avg(residual) AS residual_mean"))
    )
