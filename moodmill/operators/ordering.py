"""Skew-aware ranks, running totals and moving averages.

A standard window sorts each group in a single task. These operators detect hot keys first,
range-partition their rows, process the partitions in parallel and combine the results.
The input is read more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, spark_partition_id

from moodmill.operators.skew import (
    HOT_GROUP_ROWS,
    find_hot_keys,
    null_safe_join,
    split_groups,
)
from moodmill.operators.staging import materialize

Order = Sequence[str | Column]


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sum_exprs: Mapping[str, str],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add cumulative sums within each group, including the current row.

    ``sum_exprs`` maps output column names to the SQL expressions to sum, which must not be null.
    ``order_by`` must be unique within a group.
    """
    hot_keys = find_hot_keys(df, keys, hot_rows)
    if hot_keys is None:
        return _running_totals_single_window(df, keys, order_by, sum_exprs)
    skewed_df, non_skewed_df = split_groups(df, hot_keys, keys)
    return _running_totals_single_window(
        non_skewed_df, keys, order_by, sum_exprs
    ).unionByName(
        _running_totals_range_partitioned(skewed_df, keys, order_by, sum_exprs)
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    name: str,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return add_running_totals(df, keys, order_by, {name: "1L"}, hot_rows)


def moving_mean(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    window_size: int,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add each row's ``position`` in its group and the trailing ``moving_mean`` of ``value_col``.

    The mean covers the last ``window_size`` rows. Without keys, all rows form a single series.
    """
    if not keys:
        series_df = df.withColumn("_series", lit(0))
        return moving_mean(
            series_df, ["_series"], order_by, value_col, window_size, hot_rows
        ).drop("_series")

    def apply_single_window(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return input_df.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "moving_mean": avg(value_col).over(
                    window.rowsBetween(1 - window_size, 0)
                ),
            }
        )

    hot_keys = find_hot_keys(df, keys, hot_rows)
    if hot_keys is None:
        return apply_single_window(df)
    skewed_df, non_skewed_df = split_groups(df, hot_keys, keys)

    # Overlap the chunks of a skewed group by window_size - 1 rows to keep boundary windows complete.
    chunk_size = max(window_size, hot_rows // 10)
    chunk_ids_sql = f"explode(sequence(position div {chunk_size}, (position + {window_size - 1}) div {chunk_size}))"
    chunk_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("position")
        .rowsBetween(1 - window_size, 0)
    )
    skewed_result_df = (
        _running_totals_range_partitioned(skewed_df, keys, order_by, {"position": "1L"})
        .withColumn("_stretch", F.expr(chunk_ids_sql))
        .withColumn("moving_mean", avg(value_col).over(chunk_window))
        .filter(f"_stretch = position div {chunk_size}")
        .drop("_stretch")
    )
    return apply_single_window(non_skewed_df).unionByName(skewed_result_df)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group (overall if no keys), numbered in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so no single task
    receives all the rows of a hot key.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, key: str, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each non-null key's first row by ``order_col``, which must be unique."""
    agg_exprs = [F.expr(f"min_by({name}, {order_col}) AS {name}") for name in columns]
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.min(order_col).alias(order_col), *agg_exprs)
    )


def _running_totals_single_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, sum_exprs: Mapping[str, str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(F.expr(expr)).over(window) for name, expr in sum_exprs.items()}
    )


def _running_totals_range_partitioned(
    df: DataFrame, keys: Sequence[str], order_by: Order, sum_exprs: Mapping[str, str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Groups are contiguous, so this has at most one row per partition plus one per hot key.
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}")
                for name in sum_exprs
            ),
        )
    )
    partial_totals_df = _running_totals_single_window(
        partitioned_df, range_keys, order_by, sum_exprs
    )
    return (
        null_safe_join(partial_totals_df, broadcast(offsets_df), range_keys, "left")
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_{name}, 0)") for name in sum_exprs}
        )
        .drop("_range", *(f"_{name}" for name in sum_exprs))
    )
