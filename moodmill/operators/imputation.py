"""Imputation of missing numeric values by a constant, group means or iterative regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from moodmill.functions.sql import added, nan_to_null, sql_literal, quote_identifier
from moodmill.operators.moments import compute_gram_matrix
from moodmill.operators.skew import join_lookup
from moodmill.operators.staging import literal_table

# Regression imputation stores one small matrix per missingness pattern, up to 2 ** 12 in total.
MAX_REGRESSION_COLUMNS = 12


def fill_constant(
    df: DataFrame, columns: Sequence[str], fill_value: float = 0.0
) -> DataFrame:
    """Cast the columns to double and replace null and NaN with ``fill_value``."""
    target_cols = set(columns)
    return df.selectExpr(
        *(
            (
                f"coalesce({nan_to_null(name)}, {sql_literal(fill_value)}) AS {quote_identifier(name)}"
                if name in target_cols
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )


def compute_group_means(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Compute ``<column>_mean`` per ``key``, including the null key and ignoring missing values."""
    mean_exprs = [
        F.expr(f"avg({nan_to_null(name)}) AS {quote_identifier(name + '_mean')}")
        for name in columns
    ]
    return df.groupBy(quote_identifier(key)).agg(*mean_exprs)


def fill_by_group_mean(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    means_df: DataFrame | None = None,
    zero_without_key: bool = False,
) -> DataFrame:
    """Impute missing values with the group mean, falling back to 0 if there is none.

    Rows with a null key form their own group. With ``zero_without_key``, their ``columns`` are
    set to 0 instead, overwriting any observed values. Pass ``means_df`` to reuse the output of
    ``compute_group_means`` from another DataFrame.
    """
    if means_df is None:
        means_df = compute_group_means(df, columns, key)
    fill_exprs = {
        name: f"coalesce({nan_to_null(name)}, {quote_identifier(name + '_mean')}, 0D)"
        for name in columns
    }
    if zero_without_key:
        fill_exprs = {
            name: f"if({quote_identifier(key)} IS NULL, 0D, {expr})"
            for name, expr in fill_exprs.items()
        }
    return join_lookup(df, means_df, [key]).selectExpr(
        *(
            f"{fill_exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )


def fill_by_regression(
    df: DataFrame, columns: Sequence[str], n_iterations: int = 10
) -> DataFrame:
    """Impute missing values from the other columns using iterative least-squares regression.

    Missing values are initialized to the column mean; entirely missing columns stay at 0. Each
    iteration visits the incomplete columns in ascending order of missing count, regresses each
    on the others over the rows where it is observed, and updates its imputed values.

    At every step, an imputed value is a linear function of the row's observed values, shared by
    all rows with the same missingness pattern. One Gram matrix per pattern is therefore enough
    to fit every regression, regardless of the number of iterations.
    """
    if len(columns) > MAX_REGRESSION_COLUMNS:
        raise ValueError(
            f"At most {MAX_REGRESSION_COLUMNS} columns can be filled by regression."
        )
    terms = [*(f"coalesce({nan_to_null(name)}, 0D)" for name in columns), "1D"]
    pattern_sql = added(
        f"if({nan_to_null(name)} IS NULL, {1 << i}, 0)"
        for i, name in enumerate(columns)
    )
    with_pattern_df = df.selectExpr("*", f"{pattern_sql} AS _pattern")

    gram_rows = sorted(
        compute_gram_matrix(with_pattern_df, terms, ["_pattern"]).collect()
    )
    patterns = np.array([row["_pattern"] for row in gram_rows], dtype=int)
    gram_matrices = np.reshape(
        [row["products"] for row in gram_rows], (-1, len(terms), len(terms))
    )
    missing_mask = (patterns[:, None] >> np.arange(len(columns)) & 1).astype(bool)
    coefs_df = literal_table(
        df.sparkSession,
        zip(
            patterns.tolist(),
            _fit_imputation_matrices(
                gram_matrices, missing_mask, n_iterations
            ).tolist(),
        ),
        "_pattern int, _formula array<array<double>>",
    )

    fill_exprs = {}
    for i, name in enumerate(columns):
        weighted_terms_sql = (
            f"zip_with(_formula[{i}], _terms, (factor, x) -> factor * x)"
        )
        estimate_sql = f"aggregate({weighted_terms_sql}, 0D, (sum, x) -> sum + x)"
        fill_exprs[name] = F.expr(f"coalesce({nan_to_null(name)}, {estimate_sql})")
    return (
        with_pattern_df.join(broadcast(coefs_df), "_pattern")
        .selectExpr("*", f"array({', '.join(terms)}) AS _terms")
        .withColumns(fill_exprs)
        .drop("_pattern", "_formula", "_terms")
    )


def _fit_imputation_matrices(
    gram_matrices: np.ndarray, missing_mask: np.ndarray, n_iterations: int
) -> np.ndarray:
    """Fit one matrix per pattern that maps observed values and a constant 1 to the imputed row."""
    n_patterns, n_columns = missing_mask.shape
    coefs = np.tile(np.eye(n_columns + 1), (n_patterns, 1, 1))
    missing_counts = gram_matrices[:, -1, -1] @ missing_mask
    targets = [
        column
        for column in np.argsort(missing_counts, kind="stable")
        if missing_mask[:, column].any() and not missing_mask[:, column].all()
    ]
    for target in targets:
        column_sums = gram_matrices[~missing_mask[:, target], -1].sum(axis=0)
        coefs[missing_mask[:, target], target, -1] = (
            column_sums[target] / column_sums[-1]
        )
    for target in targets * n_iterations:
        observed = ~missing_mask[:, target]
        predictors = np.delete(np.arange(n_columns), target)
        imputed_gram = (
            coefs[observed] @ gram_matrices[observed] @ coefs[observed].mT
        ).sum(axis=0)
        means = imputed_gram[-1] / imputed_gram[-1, -1]
        covariance = imputed_gram / imputed_gram[-1, -1] - np.outer(means, means)
        # A small ridge penalty keeps the system solvable with constant or duplicate columns.
        ridge = 1e-9 * np.eye(len(predictors))
        slopes = np.linalg.lstsq(
            covariance[np.ix_(predictors, predictors)] + ridge,
            covariance[predictors, target],
        )[0]
        target_coefs = slopes @ coefs[~observed][:, predictors]
        target_coefs[:, -1] += means[target] - slopes @ means[predictors]
        coefs[~observed, target] = target_coefs
    return coefs
