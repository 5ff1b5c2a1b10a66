"""Descriptive statistics: counts, missing values, quantiles and histograms.

Numeric summaries take long-format ``measure`` and ``value`` rows from ``unpivot_measures``,
so columns from multiple tables can be profiled together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from moodmill.functions.sql import (
    nan_to_null,
    sql_literal,
    sql_literal_list,
    quote_identifier,
)
from moodmill.operators.ordering import add_row_number, add_running_totals
from moodmill.operators.skew import join_lookup
from moodmill.operators.staging import literal_table, materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
EDGE_TOLERANCE = 1e-9


def unpivot_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``measure`` and ``value`` rows, dropping missing values."""
    stack_args = ", ".join(
        f"{sql_literal(name)}, {nan_to_null(name)}" for name in columns
    )
    values_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (measure, value)"
    )
    return values_df.filter("value IS NOT NULL")


def describe(
    values_df: DataFrame, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quantiles per measure.

    Quantiles are linearly interpolated using cumulative counts of the distinct values,
    so no single task has to hold all values of a measure.
    """
    counts_df = materialize(
        values_df.groupBy("measure", "value").agg(expr("count(*) AS n"))
    )
    totals_df = counts_df.groupBy("measure").agg(
        expr("sum(n) AS n_values"),
        expr("if(count(*) = 1, min(value), sum(n * value) / sum(n)) AS mean"),
    )
    cumulative_df = add_running_totals(
        counts_df, ["measure"], ["value"], {"n_up_to": "n"}
    )

    def build_quantile_expr(name: str, probability: float) -> Column:
        rank_sql = f"({sql_literal(probability)} * (n_values - 1))"
        lower_sql = f"min(if(n_up_to > floor({rank_sql}), value, NULL))"
        upper_sql = f"min(if(n_up_to > ceil({rank_sql}), value, NULL))"
        return expr(
            f"{lower_sql} + ({upper_sql} - {lower_sql}) * ({rank_sql} % 1) AS {name}"
        )

    return (
        join_lookup(cumulative_df, totals_df, ["measure"])
        .groupBy("measure", "n_values", "mean")
        .agg(
            expr("count(*) AS n_distinct"),
            expr(
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), n_values - 1)) AS std"
            ),
            expr("min(value) AS min_value"),
            *(
                build_quantile_expr(name, probability)
                for name, probability in quantiles.items()
            ),
            expr("max(value) AS max_value"),
        )
        .select(
            "measure",
            "n_values",
            "n_distinct",
            "mean",
            "std",
            "min_value",
            *quantiles,
            "max_value",
        )
    )


def approximate_percentiles(
    values_df: DataFrame, percentiles: Sequence[int], relative_error: float = 0.0005
) -> DataFrame:
    """Compute an ``estimate`` per measure and ``percentile`` in one pass with a mergeable sketch.

    Each estimate is an observed value whose rank error is at most ``relative_error``
    times the measure's value count.
    """
    probabilities_sql = sql_literal_list(percentile / 100 for percentile in percentiles)
    percentiles_sql = f"percentile_approx(value, array({probabilities_sql}), {int(1 / relative_error)})"
    return (
        values_df.groupBy("measure")
        .agg(expr("count(*) AS n_values"), expr(f"{percentiles_sql} AS estimates"))
        .selectExpr("measure", "n_values", "posexplode(estimates) AS (i, estimate)")
        .selectExpr(
            "measure",
            f"array({sql_literal_list(percentiles)})[i] AS percentile",
            "n_values",
            "estimate",
        )
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of every column."""
    columns = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    return literal_table(
        df.sparkSession, columns, "position int, column_name string, column_type string"
    )


def build_missing_conditions(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL condition that matches null or NaN values."""
    return {
        name: f"{nan_to_null(name) if sql_type in ('double', 'float') else quote_identifier(name)} IS NULL"
        for name, sql_type in df.dtypes
    }


def null_counts(df: DataFrame) -> DataFrame:
    """Compute the count and share of missing values in one pass, returning one row per column."""
    conditions = build_missing_conditions(df)
    counts_sql = ", ".join(
        f"count_if({condition})" for condition in conditions.values()
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (i, n_null)")
        .selectExpr(
            f"array({sql_literal_list(conditions)})[i] AS column_name",
            "n_rows",
            "n_null",
            "try_divide(n_null, n_rows) AS null_share",
        )
    )


def unpivot_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into ``column_name`` and string ``value`` rows, dropping nulls."""
    stack_args = ", ".join(
        f"{sql_literal(name)}, string({quote_identifier(name)})" for name in columns
    )
    values_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    return values_df.filter("value IS NOT NULL")


def value_counts(values_df: DataFrame) -> DataFrame:
    """Compute per-column value counts, shares and frequency ranks from ``unpivot_categories``."""
    counts_df = materialize(
        values_df.groupBy("column_name", "value").agg(expr("count(*) AS n_rows"))
    )
    shares_df = add_share(counts_df, ["column_name"], "n_rows")
    ranked_df = add_row_number(
        shares_df, ["column_name"], [desc("n_rows"), "value"], "value_rank"
    )
    return ranked_df.withColumn("value_rank", expr("int(value_rank)"))


def add_share(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add ``share``, the row's ``count_col`` divided by its group total."""
    totals_df = df.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    with_totals_df = join_lookup(df, totals_df, keys)
    return with_totals_df.withColumn(
        "share", expr(f"try_divide({count_col}, _total)")
    ).drop("_total")


def reindex_by_key(
    df: DataFrame, key: str, key_values: Sequence, zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Reindex a DataFrame with one row per key so it contains exactly ``key_values``.

    Added rows get 0 in ``zero_fill_cols`` and null elsewhere.
    """
    schema = f"{quote_identifier(key)} {dict(df.dtypes)[key]}"
    keys_df = literal_table(df.sparkSession, [(value,) for value in key_values], schema)
    matched_df = df.filter(
        f"{quote_identifier(key)} IN ({sql_literal_list(key_values)})"
    )
    reindexed_df = keys_df.coalesce(1).join(broadcast(matched_df), key, "left")
    return (
        reindexed_df.fillna(0, list(zero_fill_cols)) if zero_fill_cols else reindexed_df
    )


def histogram(
    df: DataFrame, keys: Sequence[str], column: str, n_bins: int = 20
) -> DataFrame:
    """Count each group's values in equal-width bins from its min to its max, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. Values within
    ``EDGE_TOLERANCE`` of an edge are treated as equal to it. Constant groups have their range
    padded by 0.5 on each side. The input is read twice.
    """
    values_df = df.selectExpr(*keys, f"{nan_to_null(column)} AS value").filter(
        "value IS NOT NULL"
    )
    padding_sql = "if(min(value) = max(value), 0.5D, 0D)"
    bounds_df = values_df.groupBy(*keys).agg(
        expr(f"min(value) - {padding_sql} AS low"),
        expr(f"max(value) + {padding_sql} AS high"),
    )
    bin_width_sql = f"((high - low) / {n_bins})"
    bin_index_sql = f"floor(try_divide(value - low + {sql_literal(EDGE_TOLERANCE)}, {bin_width_sql}))"
    return (
        join_lookup(values_df, bounds_df, keys)
        .groupBy(
            *keys,
            "low",
            "high",
            expr(f"int(least({bin_index_sql}, {n_bins - 1})) + 1 AS bin"),
        )
        .count()
        .groupBy(*keys, "low", "high")
        .agg(expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(1, {n_bins})) AS bin")
        .selectExpr(
            *keys,
            "bin",
            f"low + (bin - 1) * {bin_width_sql} AS lower_edge",
            f"if(bin = {n_bins}, high, low + bin * {bin_width_sql}) AS upper_edge",
            "coalesce(try_element_at(counts, bin), 0L) AS n_cases",
        )
    )
