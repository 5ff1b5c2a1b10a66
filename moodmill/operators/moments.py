"""Standardization and moment-based statistics: correlation, co-occurrence, PCA and linear fits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moodmill.functions.sql import (
    added,
    nan_to_null,
    sql_literal,
    sql_literal_list,
    quote_identifier,
)


class ScalerStats(NamedTuple):
    """Mean and population standard deviation of a column; ``std`` is 0 for a constant column."""

    mean: float
    std: float


def fit_scaler_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute each column's mean and standard deviation in one pass, ignoring missing values."""
    return parse_scaler_stats(
        columns, df.agg(expr(build_scaler_stats_sql(columns))).first()[0]
    )


def build_scaler_stats_sql(columns: Sequence[str], condition: str = "true") -> str:
    """Build the SQL aggregate for ``parse_scaler_stats`` over rows matching ``condition``."""
    value_exprs = (f"if({condition}, {nan_to_null(name)}, NULL)" for name in columns)
    stats_exprs = (
        f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0D))"
        for x in value_exprs
    )
    return f"array({', '.join(stats_exprs)})"


def parse_scaler_stats(
    columns: Sequence[str], raw_stats: Sequence[Sequence]
) -> dict[str, ScalerStats]:
    """Parse the result of a ``build_scaler_stats_sql`` aggregate into per-column statistics."""
    return {
        name: ScalerStats(mean or 0.0, std)
        for name, (mean, std) in zip(columns, raw_stats)
    }


def apply_scaling(
    df: DataFrame, scaler_stats: Mapping[str, ScalerStats], suffix: str = "_scaled"
) -> DataFrame:
    """Add or replace ``<column><suffix>`` with z-scores; constant columns scale to 0."""
    return df.withColumns(
        {
            name
            + suffix: expr(
                f"({nan_to_null(name)} - {sql_literal(mean)}) / {sql_literal(std)}"
                if std
                else f"if({nan_to_null(name)} IS NULL, NULL, 0D)"
            )
            for name, (mean, std) in scaler_stats.items()
        }
    )


def standardize(
    df: DataFrame, columns: Sequence[str], suffix: str = "_scaled"
) -> DataFrame:
    """Scale the columns to mean 0 and population standard deviation 1, fitting on ``df``."""
    return apply_scaling(df, fit_scaler_stats(df, columns), suffix)


def compute_gram_matrix(
    df: DataFrame, terms: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the Gram matrix of the SQL expressions in ``terms`` per group.

    ``products`` holds the full symmetric matrix in row-major order. Duplicate rows are
    pre-aggregated, which shrinks low-cardinality data such as coded answers before multiplying.
    """
    n_terms = len(terms)
    counts_df = (
        df.selectExpr(
            *keys, *(f"double({term}) AS _x{i}" for i, term in enumerate(terms))
        )
        .groupBy(*keys, *(f"_x{i}" for i in range(n_terms)))
        .count()
    )
    sum_exprs = {
        (i, j): f"coalesce(sum(count * _x{i} * _x{j}), 0D)"
        for i, j in combinations_with_replacement(range(n_terms), 2)
    }
    cells_sql = ", ".join(
        sum_exprs[min(i, j), max(i, j)] for i in range(n_terms) for j in range(n_terms)
    )
    return counts_df.groupBy(*keys).agg(
        expr("coalesce(sum(count), 0) AS n_rows"),
        expr(f"array({cells_sql}) AS products"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson ``correlation`` for every ordered pair of columns with no missing values.

    The correlation is null if either column is constant, including on the diagonal.
    """
    # Shifting by an arbitrary row keeps the sums small, and exactly 0 for a constant column.
    offsets = df.select(*map(quote_identifier, columns)).first() or [0] * len(columns)
    terms = [
        *(
            f"{quote_identifier(name)} - {sql_literal(x)}"
            for name, x in zip(columns, offsets)
        ),
        "1",
    ]

    def build_scatter_sql(i: str, j: str) -> str:
        n_terms = len(terms)
        sum_exprs = (
            f"products[{index} * {n_terms} + {n_terms - 1}]" for index in (i, j)
        )
        return f"(products[{i} * {n_terms} + {j}] - try_divide({' * '.join(sum_exprs)}, n_rows))"

    corr_sql = f"try_divide({build_scatter_sql('a', 'b')}, sqrt({build_scatter_sql('a', 'a')} * {build_scatter_sql('b', 'b')}))"
    return (
        _explode_column_pairs(compute_gram_matrix(df, terms), columns)
        .selectExpr("item_a", "item_b", f"{corr_sql} AS correlation")
        .withColumn("correlation", expr("correlation / greatest(1, abs(correlation))"))
    )


def cooccurrence_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and share of rows where both columns are positive, per ordered pair."""
    gram_df = compute_gram_matrix(
        df, [f"if({nan_to_null(name)} > 0, 1, 0)" for name in columns]
    )
    pair_count_sql = f"products[a * {len(columns)} + b]"
    return _explode_column_pairs(gram_df, columns).selectExpr(
        "item_a",
        "item_b",
        f"bigint({pair_count_sql}) AS n_both",
        f"try_divide({pair_count_sql}, n_rows) AS share",
    )


def add_principal_components(
    df: DataFrame, columns: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Add the PCA projections ``pc1``, ``pc2``, ... of columns that are already centered.

    Each component's sign is chosen so its largest-magnitude loading (first on ties) is positive.
    """
    terms = [quote_identifier(name) for name in columns]
    scatter_matrix = np.reshape(
        compute_gram_matrix(df, terms).first()["products"], (len(terms), -1)
    )
    components = np.linalg.eigh(scatter_matrix).eigenvectors.T[::-1][:n_components]
    projections = []
    for i, component in enumerate(components, start=1):
        max_abs_index = np.argmax(np.abs(component) >= np.abs(component).max() - 1e-12)
        loadings = component * np.sign(component[max_abs_index])
        projection_sql = added(
            f"{sql_literal(weight)} * {term}" for weight, term in zip(loadings, terms)
        )
        projections.append(f"{projection_sql} AS pc{i}")
    return df.selectExpr("*", *projections)


def add_linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Add the least-squares ``slope``, ``intercept`` and ``fitted`` value of ``y`` on ``x``.

    If ``x`` is constant, the slope is 0 and the intercept is the mean of ``y``.
    """
    x, y = nan_to_null(x), nan_to_null(y)
    slope, x_mean, y_mean = df.selectExpr(
        f"coalesce(if(min({x}) < max({x}), regr_slope({y}, {x}), NULL), 0D)",
        f"coalesce(regr_avgx({y}, {x}), 0D)",
        f"coalesce(regr_avgy({y}, {x}), 0D)",
    ).first()
    slope, intercept = sql_literal(slope), sql_literal(y_mean - slope * x_mean)
    return df.selectExpr(
        "*",
        f"{slope} AS slope",
        f"{intercept} AS intercept",
        f"{intercept} + {slope} * {x} AS fitted",
    )


def _explode_column_pairs(gram_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the Gram matrix row into one row per column index pair (``a``, ``b``), with names."""
    explode_sql = f"posexplode(array({sql_literal_list(columns)}))"
    exploded_df = gram_df.selectExpr("*", f"{explode_sql} AS (a, item_a)")
    return exploded_df.selectExpr("*", f"{explode_sql} AS (b, item_b)")
