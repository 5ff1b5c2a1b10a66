"""Reproducible, exact-size sampling, train/test splits, folds and class balancing.

``key`` is always a column that uniquely identifies a row. See ``moodmill.functions.randomness``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from moodmill.functions.randomness import (
    DEFAULT_SEED,
    random_int64,
    random_uniform,
    random_index,
)
from moodmill.operators.skew import join_lookup
from moodmill.session import clamp_partition_count

N_FOLDS = 5
TEST_PERCENT = 20

# Columns added by ``assign_stratified_splits``.
SPLIT_COLUMNS = ("is_test", "fold", "inner_fold")
# Conditions that select the holdout and per-fold test rows from ``assign_stratified_splits``.
HOLDOUT_CONDITION = "is_test"
FOLD_CONDITIONS = tuple(f"fold = {fold}" for fold in range(1, N_FOLDS + 1))


def sample_rows(
    df: DataFrame, key: str, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or all rows if there are fewer.

    Selects the rows with the lowest random values. A threshold prefilter limits the final merge
    to slightly more than ``sample_size`` rows, and is doubled until enough rows pass. The keys
    are read several times.
    """
    random_value = random_uniform(key, "sample", seed)
    n_rows = df.count()
    if n_rows <= sample_size:
        return df
    threshold = (sample_size + 4 * math.sqrt(sample_size) + 1) / n_rows
    while df.filter(random_value < threshold).count() < sample_size:
        threshold *= 2
    return (
        df.filter(random_value < threshold)
        .orderBy(random_value, key)
        .limit(sample_size)
    )


def add_random_positions(
    df: DataFrame, key: str, strata: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``, a random permutation of 1 to ``stratum_rows`` within each stratum.

    Rows are bucketed by the leading bits of a random value. Buckets are balanced regardless of
    data skew, so each is numbered independently and offset by the size of the preceding buckets.
    The input is read twice.
    """
    bucket_bits = (4 * clamp_partition_count(df.sparkSession)).bit_length()
    bucketed_df = df.withColumn("_draw", random_int64(key, "shuffle", seed)).withColumn(
        "_slice", expr(f"shiftright(_draw, {64 - bucket_bits})")
    )
    bucket_keys = [*strata, "_slice"]
    stratum_window = Window.partitionBy(*strata)
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (
                F.sum("count").over(stratum_window.orderBy("_slice")) - col("count")
            ).alias("_offset"),
            F.sum("count").over(stratum_window).alias("stratum_rows"),
        )
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", key)
    )
    return (
        join_lookup(bucketed_df, offsets_df, bucket_keys)
        .withColumn("position", bucket_row_number + col("_offset"))
        .drop("_draw", "_slice", "_offset")
    )


def assign_stratified_splits(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = (),
    test_percent: int = TEST_PERCENT,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a holdout split and cross-validation folds with exact proportions per stratum.

    ``is_test`` flags ``test_percent`` of the rows, rounded up. ``fold`` assigns all rows to
    folds whose sizes differ by at most 1. ``inner_fold`` is balanced across both, for nested
    cross-validation within a training set.
    """
    return (
        add_random_positions(df, key, strata, seed)
        .selectExpr(
            "*",
            f"(position - 1) * 100 < stratum_rows * {test_percent} AS is_test",
            f"int((position - 1) % {n_folds}) + 1 AS fold",
            f"int((position + (position - 1) div {n_folds}) % {n_folds}) + 1 AS inner_fold",
        )
        .drop("position", "stratum_rows")
    )


def training_split_ids(test_conditions: Sequence[str]) -> Column:
    """Return ``fits``, the IDs of the splits whose training set includes the row."""
    split_ids_sql = ", ".join(
        f"if({is_test}, NULL, {split_id})"
        for split_id, is_test in enumerate(test_conditions)
    )
    return expr(f"array_compact(array({split_ids_sql})) AS fits")


def add_oversampling_counts(
    df: DataFrame, key: str, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``copies``, the number of times each row should appear to balance the 0/1 labels.

    If positives exist and are the minority, they are sampled with replacement to match the
    number of negatives, so some may get zero copies. Every other row gets one copy.
    The input is read several times.
    """
    n_positives, n_negatives = df.selectExpr(
        f"count_if({label_col} = 1)", f"count_if({label_col} = 0)"
    ).first()
    if not 0 < n_positives < n_negatives:
        return df.withColumn("copies", lit(1))
    position_counts_df = (
        df.sparkSession.range(n_negatives)
        .groupBy(random_index("id", n_positives, "bootstrap", seed).alias("position"))
        .agg(expr("int(count(*)) AS copies"))
    )
    # Number only the keys, and shuffle only the positive rows to join their sample counts.
    minority_df = df.filter(f"{label_col} = 1")
    remaining_df = df.filter(f"NOT {label_col} <=> 1")
    key_counts_df = add_random_positions(minority_df.select(key), key, seed=seed).join(
        position_counts_df, "position"
    )
    resampled_df = minority_df.join(
        key_counts_df.select(key, "copies"), key, "left"
    ).fillna(0, "copies")
    return remaining_df.withColumn("copies", lit(1)).unionByName(resampled_df)


def repeat_rows(df: DataFrame, count_col: str, batch: int = 1000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    Rows with more than ``batch`` copies are first split into batches and repartitioned, so
    heavily oversampled rows are not exploded in a single task.
    """
    unbatched_df = df.filter(f"{count_col} BETWEEN 1 AND {batch}").selectExpr(
        "*", f"{count_col} AS _times"
    )
    batched_df = (
        df.filter(f"{count_col} > {batch}")
        .selectExpr("*", f"explode(sequence(0, {count_col} - 1, {batch})) AS _done")
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", f"least({batch}, {count_col} - _done) AS _times")
        .drop("_done")
    )
    repeated_df = unbatched_df.unionByName(batched_df).selectExpr(
        "*", "explode(sequence(1, _times)) AS _copy"
    )
    return repeated_df.drop("_times", "_copy")


def class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Compute ``n_rows`` and two class imbalance weights for each 0/1 label present.

    ``balanced_weight`` gives every class the same total weight. ``boosting_weight`` is 1 for
    negatives and the negative-to-positive ratio for positives.
    """
    return (
        df.selectExpr(
            f"count_if({label_col} = 0) AS negatives",
            f"count_if({label_col} = 1) AS positives",
        )
        .selectExpr(
            "*", f"posexplode(array(negatives, positives)) AS ({label_col}, n_rows)"
        )
        .filter("n_rows > 0")
        .selectExpr(
            label_col,
            "n_rows",
            "(negatives + positives) / ((sign(negatives) + sign(positives)) * n_rows)"
            " AS balanced_weight",
            f"if({label_col} = 1, negatives / n_rows, 1D) AS boosting_weight",
        )
    )
