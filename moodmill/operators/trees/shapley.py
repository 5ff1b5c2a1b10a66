"""Exact Shapley values of a tree ensemble's margin (Lundberg, Erion and Lee, 2018).

A feature outside the coalition follows both branches of a split, in proportion to their training
weight. A leaf's contribution to a row's values then depends only on which feature conditions on
its path the row satisfies, so each leaf needs one small table, and each row one lookup per leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moodmill.operators.batches import SparseRows
from moodmill.operators.trees.ensemble import Ensemble
from moodmill.operators.trees.splits import LEAF, depth_of
from moodmill.session import ship_library

MAX_DEPTH = 8
ROW_BATCH_SIZE = 2000


class LeafTable(NamedTuple):
    """Precomputed Shapley contributions of one leaf.

    A row reaches the leaf if ``low < value <= high`` for all ``features`` on its path.
    ``table[i, mask]`` is the leaf's contribution to feature i, where ``mask`` has a bit set
    for each feature condition the row satisfies.
    """

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    table: np.ndarray


def mean_absolute_shapley(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return ``position`` and ``mean_abs_shapley`` over all rows for each feature used in a split."""
    if any(depth_of(tree["node"][-1]) > MAX_DEPTH for tree in ensemble.trees):
        raise ValueError(
            f"Shapley tables are built for trees of depth {MAX_DEPTH} at most."
        )
    ship_library(df.sparkSession)
    broadcast_ensemble = df.sparkSession.sparkContext.broadcast(ensemble)
    n_features = ensemble.width

    def sum_absolute_shapley(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Build the tables on the executors because they are many times larger than the trees.
        tables = build_leaf_tables(broadcast_ensemble.value)
        for batch in batches:
            for start in range(0, len(batch), ROW_BATCH_SIZE):
                chunk = batch.slice(start, ROW_BATCH_SIZE)
                rows = SparseRows.from_arrow(
                    chunk["indices"], chunk["weights"], n_features
                )
                used_features, values = shapley_values(tables, rows)
                columns = [
                    used_features,
                    np.abs(values).sum(axis=1),
                    np.full(len(used_features), len(chunk)),
                ]
                yield pa.record_batch(columns, ["position", "magnitude", "n_rows"])

    return (
        df.select("indices", "weights")
        .mapInArrow(
            sum_absolute_shapley, "position int, magnitude double, n_rows bigint"
        )
        .groupBy("position")
        .agg(expr("sum(magnitude) / sum(n_rows) AS mean_abs_shapley"))
    )


def shapley_values(
    tables: list[LeafTable], rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features used in splits and a feature-by-row matrix of their Shapley values."""
    used_features = np.array(
        sorted({feature for leaf in tables for feature in leaf.features}), np.int32
    )
    inputs = rows.lookup(used_features)(np.arange(len(rows)), used_features[:, None])
    values = np.zeros(inputs.shape)
    for leaf in tables:
        positions = np.searchsorted(used_features, leaf.features)
        in_bounds = (inputs[positions] > leaf.low[:, None]) & (
            inputs[positions] <= leaf.high[:, None]
        )
        values[positions] += leaf.table[:, 2 ** np.arange(len(positions)) @ in_bounds]
    return used_features, values


def build_leaf_tables(ensemble: Ensemble) -> list[LeafTable]:
    """Build a contribution table for every non-root leaf."""
    tables = []
    for tree in ensemble.trees:
        splits = {
            node: (feature, threshold) for node, feature, threshold, *_ in tree.tolist()
        }
        leaves = tree[(tree["feature"] == LEAF) & (tree["node"] > 1)][
            ["node", "weight", "value"]
        ]
        cover = dict.fromkeys(splits, 0.0)
        for node, weight, _ in leaves.tolist():
            for levels_up in range(depth_of(node) + 1):
                cover[node >> levels_up] += weight + 1e-12
        for node, _, value in leaves.tolist():
            path = {}
            for child in (node >> levels_up for levels_up in range(depth_of(node))):
                feature, threshold = splits[child >> 1]
                low, high, cover_fraction = path.get(feature, (-np.inf, np.inf, 1.0))
                low, high = (
                    (max(low, threshold), high)
                    if child & 1
                    else (low, min(high, threshold))
                )
                path[feature] = (
                    low,
                    high,
                    cover_fraction * cover[child] / cover[child >> 1],
                )
            low, high, cover_fractions = np.array(list(path.values())).T
            table = ensemble.scale * value * _build_path_table(cover_fractions)
            tables.append(LeafTable(np.array(list(path)), low, high, table))
    return tables


def _build_path_table(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values of a leaf's indicator function, per path feature and condition mask.

    ``sums_by_size[i, mask, s]`` is the probability of passing the splits on all features other
    than i, summed over the size-s coalitions of those features.
    """
    n_features = len(cover_fractions)
    in_bounds = (np.arange(2**n_features) >> np.arange(n_features)[:, None]) & 1
    sums_by_size = np.zeros((n_features, 2**n_features, n_features))
    sums_by_size[..., 0] = 1
    for feature in range(n_features):
        extended = sums_by_size * cover_fractions[feature]
        extended[..., 1:] += sums_by_size[..., :-1] * in_bounds[feature, :, None]
        extended[feature] = sums_by_size[feature]
        sums_by_size = extended
    coalition_weights = [
        1 / (n_features * math.comb(n_features - 1, size)) for size in range(n_features)
    ]
    return (in_bounds - cover_fractions[:, None]) * (sums_by_size @ coalition_weights)
