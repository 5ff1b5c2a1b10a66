"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, spark_partition_id

from moodmill.functions.sql import quote_identifier
from moodmill.operators.staging import BROADCAST_ROWS, collect_if_small, materialize
from moodmill.session import clamp_partition_count

HOT_GROUP_ROWS = 100_000
MAX_HOT_GROUPS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does."""
    key_aliases = {key: f"_key{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame | None:
    """Return the keys with more than ``hot_rows`` rows, with a broadcast hint, or ``None``.

    Only the ``MAX_HOT_GROUPS`` largest groups are returned. Any other group holds less than
    ``1 / MAX_HOT_GROUPS`` of the table, which is a normal task size and needs no skew handling.
    """
    counts_df = df.groupBy(*map(quote_identifier, keys)).agg(expr("count(*) AS _rows"))
    largest_df = (
        counts_df.filter(f"_rows > {hot_rows}")
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_GROUPS)
    )
    hot_keys = largest_df.drop("_rows").toArrow()
    if hot_keys.num_rows == 0:
        return None
    return broadcast(
        df.sparkSession.createDataFrame(hot_keys, counts_df.drop("_rows").schema)
    )


def split_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose keys appear in ``groups`` and the remaining rows."""
    return null_safe_join(df, groups, keys, "left_semi"), null_safe_join(
        df, groups, keys, "left_anti"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = BROADCAST_ROWS,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Left-join a lookup table that has one row per key, handling key skew in ``df``.

    A small lookup is broadcast in full. Otherwise, hot keys use a broadcast join, or a salted
    join if their lookup rows are still too large, and the remaining keys use a shuffle join.
    """
    collected = collect_if_small(lookup, broadcast_rows)
    if collected is not None:
        lookup = df.sparkSession.createDataFrame(collected, lookup.schema)
        return null_safe_join(df, broadcast(lookup), keys, "left")
    lookup = materialize(lookup)
    hot_keys = find_hot_keys(df, keys, hot_rows)
    if hot_keys is None:
        return null_safe_join(df, lookup, keys, "left")
    skewed_df, non_skewed_df = split_groups(df, hot_keys, keys)
    hot_lookup = null_safe_join(lookup, hot_keys, keys, "left_semi")
    if collect_if_small(hot_lookup) is not None:
        skewed_df = null_safe_join(skewed_df, broadcast(hot_lookup), keys, "left")
    else:
        n_salts = clamp_partition_count(df.sparkSession)
        salted_df = skewed_df.withColumn("_salt", spark_partition_id() % n_salts)
        salted_lookup = hot_lookup.withColumn(
            "_salt", expr(f"explode(sequence(0, {n_salts - 1}))")
        )
        skewed_df = null_safe_join(
            salted_df, salted_lookup, [*keys, "_salt"], "left"
        ).drop("_salt")
    return null_safe_join(non_skewed_df, lookup, keys, "left").unionByName(skewed_df)
