"""Exact pairwise comparison within buckets of any size.

A large bucket is split into blocks, and each pair of blocks forms a tile. Tiles are distributed
across the cluster, so a task needs at most two blocks of a bucket at once. Pairs are generated
as bounded index arrays inside a task and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from moodmill.llm.arrays import (
    segment_positions,
    find_run_ends,
    flag_run_starts,
    slice_by_weight,
    rebatch_by_group,
)
from moodmill.llm.tasks import Batches, join_skewed_groups, map_batches, materialize

BLOCK_ROWS = 1024
PAIRS_PER_BATCH = 2**16
TILE_KEY_COLUMNS = ["bucket", "low_block", "high_block"]

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def partition_into_tiles(
    members_df: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Replicate each ``item`` of a ``bucket`` to its tiles, dropping single-item buckets."""
    sizes_df = materialize(
        members_df.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    n_blocks = f"ceil(size / {block_rows})"
    return (
        join_skewed_groups(members_df, sizes_df, ["bucket"], "size")
        .selectExpr(
            *members_df.columns,
            f"pmod(xxhash64(item), {n_blocks}) AS block",
            f"explode(sequence(0, {n_blocks} - 1)) AS partner",
        )
        .selectExpr(
            *members_df.columns,
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "block > partner AS is_high",
        )
    )


def compare_in_tiles(
    tiles_df: DataFrame, compare: Callable[[pa.Table, Pairs], Sequence], schema: str
) -> DataFrame:
    """Call ``compare`` with batches of complete tiles and the row indices of their pairs.

    Each pair of members in a bucket is generated exactly once.
    """

    def compare_partition(batches: Batches) -> Iterator[Sequence]:
        for table in rebatch_by_group(batches, TILE_KEY_COLUMNS):
            yield compare(table, _generate_pairs(table))

    sorted_df = tiles_df.repartition(*TILE_KEY_COLUMNS).sortWithinPartitions(
        *TILE_KEY_COLUMNS, "is_high", "item"
    )
    return map_batches(sorted_df, compare_partition, schema)


def _generate_pairs(table: pa.Table) -> Pairs:
    bucket, low, high, is_high = (
        np.asarray(table[name]) for name in (*TILE_KEY_COLUMNS, "is_high")
    )
    row_indices = np.arange(len(table))
    # Diagonal tiles pair each row with later rows; others pair it with all of the higher block.
    block_end = find_run_ends(flag_run_starts(bucket, low, high, is_high))
    right_start = np.where(low == high, row_indices + 1, block_end)
    pair_counts = find_run_ends(flag_run_starts(bucket, low, high)) - right_start
    for chunk in slice_by_weight(pair_counts, PAIRS_PER_BATCH):
        counts = pair_counts[chunk]
        right_indices = np.repeat(right_start[chunk], counts) + segment_positions(
            counts
        )
        yield np.repeat(row_indices[chunk], counts), right_indices
