"""Connected components, using NumPy union-find within tasks and iterative joins across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from moodmill.llm.tasks import Batches, join_skewed_groups, map_batches, materialize
from moodmill.operators.skew import HOT_GROUP_ROWS
from moodmill.operators.staging import create_scratch_folder

# Approximate maximum number of edges that a task merges at a time.
EDGES_PER_BATCH = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into ``roots``, which maps each node to its smallest connected node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def add_connected_components(
    items: DataFrame, edges: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each item's connected component.

    ``items`` must be unique on ``item`` and is read twice. ``edges`` has ``item`` and ``other``.
    """
    roots = _find_roots(edges, hot_rows)
    with_roots = items.join(roots, "item", "left").withColumn(
        "root", coalesce("root", "item")
    )
    components = materialize(
        items.join(roots, "item")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"), count("*").alias("n_items"))
    )
    return (
        join_skewed_groups(
            with_roots, components, ["root"], "n_items", "left", hot_rows
        )
        .withColumn("component_id", coalesce("component_id", "first_id"))
        .drop("root", "n_items")
    )


def _find_roots(edges: DataFrame, hot_rows: int) -> DataFrame:
    """Map each linked ``item`` to its ``root``, the smallest item in its component.

    Edges point from the larger item to the smaller. Each iteration advances an item's lowest
    edge by one hop (pointer jumping) and rewires its other edges to their endpoints' parents.
    This halves path lengths until every component is a star graph.
    """
    edges = map_batches(
        _orient_edges(edges), _contract_to_stars, "item bigint, other bigint"
    )
    previous_scratch = None
    while True:
        scratch = create_scratch_folder(edges.sparkSession)
        edges = materialize(edges, scratch)
        if previous_scratch:
            previous_scratch.discard()
        endpoints = edges.selectExpr(
            "stack(2, item, other, other, NULL) AS (item, other)"
        )
        nodes = endpoints.groupBy("item").agg(
            F.min("other").alias("lowest"), count("*").alias("n")
        )
        nodes = materialize(nodes, scratch)
        if not nodes.filter("lowest IS NOT NULL AND n > 1").count():
            return nodes.select("item", coalesce("lowest", "item").alias("root"))
        targets = nodes.selectExpr(
            "item AS other", "coalesce(lowest, item) AS beyond", "n"
        )
        edges = join_skewed_groups(edges, nodes, ["item"], "n", hot_rows=hot_rows).drop(
            "n"
        )
        edges = join_skewed_groups(edges, targets, ["other"], "n", hot_rows=hot_rows)
        edges = edges.selectExpr(
            "if(other = lowest, item, lowest) AS item", "beyond AS other"
        )
        edges = _orient_edges(edges)
        previous_scratch = scratch


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(item, other) AS item", "least(item, other) AS other"
    )
    return oriented.filter("item != other").distinct()


def _contract_to_stars(batches: Batches) -> Iterator[np.ndarray]:
    """Replace a partition's edges with star graphs that preserve connectivity."""
    stars = empty_edges = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [stars, [np.asarray(batch["item"]), np.asarray(batch["other"])]]
        )
        items, endpoints = np.unique(edges, return_inverse=True)
        roots = np.arange(len(items))
        union_edges(roots, *endpoints.reshape(2, -1))
        stars = np.array([items, items[roots]])[:, items != items[roots]]
        if stars.shape[1] >= EDGES_PER_BATCH:
            yield np.ascontiguousarray(stars)
            stars = empty_edges
    yield np.ascontiguousarray(stars)
