"""Per-group evaluation metrics for classification and regression models.

Classification inputs need a 0/1 ``actual`` column and a ``score``; regression inputs need a
numeric ``actual`` column and an ``estimate``. These columns must not contain missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, expr

from moodmill.functions.numeric import format_mean_std
from moodmill.functions.sql import sql_double_array
from moodmill.operators.ordering import add_running_totals
from moodmill.operators.staging import literal_table, materialize

BASELINE = "baseline"
PREDICTION_SQL = "int(score > 0.5)"
AUC_QUANTILES = 2000

# Mann-Whitney AUC over distinct scores in ascending order: for each positive, count the
# negatives with a lower score, plus half of those with an equal score.
_AUC_SQL = """try_divide(sum(positives * (negatives_up_to - negatives / 2)),
                     double(sum(positives)) * sum(negatives)) AS auc"""


def binary_metrics(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and exact ROC AUC per group.

    Ratios with a zero denominator are 0; ``auc`` is null if either class is absent.
    """
    score_counts_df = materialize(
        predictions_df.groupBy(*keys, "score").agg(
            expr("count_if(actual = 1) AS positives"),
            expr("count_if(actual = 0) AS negatives"),
        )
    )
    return (
        add_running_totals(
            score_counts_df, keys, ["score"], {"negatives_up_to": "negatives"}
        )
        .groupBy(*keys)
        .agg(
            expr(f"sum(positives * {PREDICTION_SQL}) AS tp"),
            expr(f"sum(negatives * {PREDICTION_SQL}) AS fp"),
            expr(f"sum(positives * (1 - {PREDICTION_SQL})) AS fn"),
            expr(f"sum(negatives * (1 - {PREDICTION_SQL})) AS tn"),
            expr(_AUC_SQL),
        )
        .selectExpr(
            *keys,
            *("tp", "fp", "fn", "tn"),
            "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
            "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
            "coalesce(try_divide(tp, tp + fn), 0D) AS recall",
            "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1",
            "auc",
        )
    )


def approximate_auc(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts and ROC AUC to within 0.001, in one pass without a full sort.

    Each class's scores are approximated by evenly spaced quantiles, so the error bound holds
    for any score distribution and ties are preserved.
    """
    probabilities_sql = sql_double_array(
        (i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)
    )
    score_counts_df = (
        predictions_df.groupBy(*keys, "actual")
        .agg(
            expr("count(*) AS n_cases"),
            expr(
                f"percentile_approx(score, {probabilities_sql}, {3 * AUC_QUANTILES}) AS scores"
            ),
        )
        .selectExpr(*keys, "actual", "n_cases", "explode_outer(scores) AS score")
        .repartition(*keys)
        .groupBy(*keys, "score")
        .agg(
            expr("count_if(actual = 1) AS positives"),
            expr("count_if(actual = 0) AS negatives"),
            expr("max(n_cases * actual) AS all_positives"),
            expr("max(n_cases * (1 - actual)) AS all_negatives"),
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy("score")
    )
    return (
        score_counts_df.withColumn("negatives_up_to", cumulative_negatives)
        .groupBy(*keys)
        .agg(
            expr(_AUC_SQL),
            expr("max(all_positives) AS _p"),
            expr("max(all_negatives) AS _n"),
        )
        .selectExpr(*keys, "_p AS positives", "_n AS negatives", "auc")
    )


def confusion_matrix(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all four confusion matrix cells per group, with shares normalized by actual class."""
    cells_sql = ", ".join(
        f"struct({actual} AS actual, {predicted} AS predicted,"
        f" count_if(actual = {actual} AND {PREDICTION_SQL} = {predicted}) AS n_cases,"
        f" count_if(actual = {actual}) AS class_cases)"
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return (
        predictions_df.groupBy(*keys)
        .agg(expr(f"array({cells_sql}) AS cells"))
        .selectExpr(*keys, "inline(cells)")
        .withColumn("share", expr("try_divide(n_cases, class_cases)"))
        .drop("class_cases")
    )


def regression_metrics(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_cases``, ``mae``, ``rmse`` and ``r2`` (null if ``actual`` is constant).

    Also returns the mean and variance of ``actual``, and the combined range of ``actual``
    and ``estimate`` for use as scatter plot axis limits.
    """
    variance_sql = "if(min(actual) < max(actual), var_pop(actual), 0D)"
    mse_sql = "avg((actual - estimate) * (actual - estimate))"
    return predictions_df.groupBy(*keys).agg(
        expr("count(*) AS n_cases"),
        expr("avg(abs(actual - estimate)) AS mae"),
        expr(f"sqrt({mse_sql}) AS rmse"),
        expr(f"1 - try_divide({mse_sql}, {variance_sql}) AS r2"),
        expr("avg(actual) AS actual_mean"),
        expr(f"{variance_sql} AS actual_variance"),
        expr("min(least(actual, estimate)) AS axis_min"),
        expr("max(greatest(actual, estimate)) AS axis_max"),
    )


def add_baseline_rmse(fold_metrics_df: DataFrame, key: str) -> DataFrame:
    """Add the RMSE of predicting the out-of-fold mean to per-fold ``regression_metrics``."""
    window_sql = f"OVER (PARTITION BY {key})"
    train_mean_sql = f"""try_divide(sum(n_cases * actual_mean) {window_sql} - n_cases * actual_mean,
                                 sum(n_cases) {window_sql} - n_cases)"""
    rmse_sql = f"sqrt(actual_variance + pow(actual_mean - {train_mean_sql}, 2))"
    return fold_metrics_df.selectExpr("*", f"{rmse_sql} AS baseline_rmse")


def add_residual(predictions_df: DataFrame) -> DataFrame:
    """Add ``residual``, which is positive when the model underpredicts."""
    return predictions_df.selectExpr("*", "actual - estimate AS residual")


def summarize_residuals(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the residual count, mean, sample standard deviation, min, max and MAE per group."""
    return (
        add_residual(predictions_df)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS n_cases"),
            expr("avg(residual) AS residual_mean"),
            expr("stddev_samp(residual) AS residual_std"),
            expr("min(residual) AS residual_min"),
            expr("max(residual) AS residual_max"),
            expr("avg(abs(residual)) AS abs_mean"),
        )
    )


def fill_missing_folds(
    metrics_df: DataFrame,
    models: Sequence[str],
    n_folds: int,
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Return one row per ``model`` and 1-based ``fold``, given metrics per 0-based ``split``.

    Empty folds get 0 in ``zero_fill_cols`` and null in the other metric columns.
    """
    grid_rows = [
        (model, split, split + 1) for model in models for split in range(n_folds)
    ]
    grid_df = literal_table(
        metrics_df.sparkSession, grid_rows, "model string, split int, fold int"
    )
    all_folds_df = grid_df.coalesce(1).join(
        broadcast(metrics_df), ["model", "split"], "left"
    )
    return all_folds_df.drop("split").fillna(0, list(zero_fill_cols))


def summarize_folds(fold_metrics_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute each metric's mean and population std across folds per ``model``, also as text."""
    summary_df = fold_metrics_df.groupBy("model").agg(
        expr("int(count(*)) AS n_folds"),
        *(expr(f"avg({metric}) AS {metric}_mean") for metric in metrics),
        *(expr(f"stddev_pop({metric}) AS {metric}_std") for metric in metrics),
    )
    columns: list[str | Column] = ["model", "n_folds"]
    for metric in metrics:
        mean_col = f"{metric}_mean"
        std_col = f"{metric}_std"
        columns += [
            mean_col,
            std_col,
            format_mean_std(mean_col, std_col).alias(f"{metric}_mean_std"),
        ]
    return summary_df.select(*columns)


def flag_best_model(
    results_df: DataFrame,
    metric: str,
    lower_is_better: bool = False,
    excluded_model: str | None = None,
) -> DataFrame:
    """Add ``is_best`` to a DataFrame with one row per ``model``, breaking ties alphabetically.

    ``excluded_model`` and models with a null metric are never selected.
    """
    results_df = materialize(results_df)
    best_row = (
        results_df.filter(
            col(metric).isNotNull() & ~col("model").eqNullSafe(excluded_model)
        )
        .orderBy(asc(metric) if lower_is_better else desc(metric), "model")
        .first()
    )
    return results_df.withColumn(
        "is_best", col("model").eqNullSafe(best_row and best_row.model)
    )
