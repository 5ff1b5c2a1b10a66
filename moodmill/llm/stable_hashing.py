"""Near-duplicate vector detection using Euclidean p-stable LSH and exact cosine verification.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table buckets
vectors by their quantised Gaussian projections. The number of projections per table is chosen so
that unrelated vectors rarely collide, and the number of tables so that a pair exactly at the
threshold is missed with probability ``miss_chance`` regardless of dataset size. The false
negative rate is much lower for closer pairs.

Exact duplicates are hashed once. Counting the edges among ``m`` distinct near duplicates takes
``m * m`` comparisons, which are distributed across tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
)

from moodmill.functions.randomness import DEFAULT_SEED
from moodmill.llm.components import union_edges, add_connected_components
from moodmill.llm.tasks import Batches, join_skewed_groups, map_batches, materialize
from moodmill.llm.tiles import BLOCK_ROWS, Pairs, compare_in_tiles, partition_into_tiles
from moodmill.llm.vectors import is_valid_vector
from moodmill.operators.batches import from_matrix, group_positions_by_value, to_matrix

COSINE_THRESHOLD = 0.98
FALSE_NEGATIVE_RATE = 1e-6
WIDTH_IN_RADII = 8
FALSE_POSITIVES_PER_BUCKET = 0.05
VALUES_PER_BATCH = 2**18


@dataclass(frozen=True)
class HashTables:
    """``n_tables`` LSH functions, each with ``n_projections`` projections binned by ``width``."""

    n_tables: int
    n_projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(cls, n_vectors: int, threshold: float, miss_chance: float, seed: int):
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = WIDTH_IN_RADII * radius
        unrelated_collision_prob = _collision_probability(math.sqrt(2), width)
        target_collision_prob = FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1)
        n_projections = math.ceil(
            math.log(target_collision_prob) / math.log(unrelated_collision_prob)
        )
        recall_per_table = _collision_probability(radius, width) ** n_projections
        n_tables = math.ceil(math.log(miss_chance) / math.log1p(-recall_per_table))
        return cls(n_tables, n_projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 64-bit bucket ID per table. Tables differ by dimensionality."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        buckets = np.empty((len(unit_vectors), self.n_tables), np.int64)
        for table in range(self.n_tables):
            projections = rng.standard_normal(
                (unit_vectors.shape[1], self.n_projections)
            )
            bins = np.floor(
                unit_vectors @ projections / self.width + rng.random(self.n_projections)
            )
            hash_coefficients = rng.integers(2**63, size=self.n_projections + 1)
            buckets[:, table] = (
                bins.astype(np.int64) @ hash_coefficients[1:] + hash_coefficients[0]
            )
        return buckets


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_chance: float = FALSE_NEGATIVE_RATE,
    block_rows: int = BLOCK_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding`` values is at least ``threshold``. ``component_id`` is the smallest ``vec_id`` in
    the connected component, and that row is marked as kept. A row has no links if its ID or label
    is null, or if its vector is null, zero or contains non-finite values. Vectors of different
    dimensions are never linked. Duplicate rows link to each other. Extra columns are ignored.
    """
    input_df = vectors.select(col("vec_id").cast("bigint"), "label", "embedding")
    is_valid = is_valid_vector() & col("label").isNotNull()
    valid_df = input_df.filter(is_valid)
    distinct_df = materialize(
        valid_df.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("item", monotonically_increasing_id())
    )
    tables = HashTables.sized_for(distinct_df.count(), threshold, miss_chance, seed)
    edges = materialize(_find_edges(distinct_df, tables, threshold, block_rows))
    components = materialize(
        add_connected_components(distinct_df, edges.select("item", "other"))
        .join(
            edges.groupBy("item").agg(F.sum("n_links").alias("n_links")), "item", "left"
        )
        .withColumn("n_links", expr("coalesce(n_links, 0) + copies - 1"))
    )
    invalid_df = input_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        join_skewed_groups(valid_df, components, ["label", "embedding"], "copies")
        .select(*invalid_df.columns)
        .unionByName(invalid_df)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _find_edges(
    distinct_df: DataFrame, tables: HashTables, threshold: float, block_rows: int
) -> DataFrame:
    """Return partial edge counts per item, each with an ``other`` item in the same component."""
    labelled_df = distinct_df.selectExpr(
        "item",
        "copies",
        "cast(embedding AS array<double>)",
        "xxhash64(label) AS label_hash",
    )
    schema = (
        "item bigint, copies bigint, embedding array<double>, buckets array<bigint>"
    )
    hashed_df = materialize(
        map_batches(labelled_df, partial(_hash_vectors, tables=tables), schema)
    )
    bucket_members = hashed_df.select(
        "item", posexplode("buckets").alias("table_number", "bucket")
    )
    # Join embeddings after tiling so only vectors that share a bucket are shuffled to it.
    tiles = partition_into_tiles(bucket_members, block_rows).join(hashed_df, "item")
    verify_pairs = partial(_count_edges, n_tables=tables.n_tables, threshold=threshold)
    return compare_in_tiles(
        tiles, verify_pairs, "item bigint, other bigint, n_links bigint"
    )


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that points ``distance`` apart collide in one Gaussian projection."""
    ratio = width / distance
    boundary_correction = -math.expm1(-(ratio**2) / 2) * math.sqrt(2 / math.pi) / ratio
    return math.erf(ratio / math.sqrt(2)) - boundary_correction


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize the vectors, zero-padding them to the largest dimension."""
    lengths = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.asarray(
        pc.list_flatten(embeddings)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_vectors(batches: Batches, tables: HashTables) -> Iterator[Sequence]:
    for batch in batches:
        dimensions = np.asarray(pc.list_value_length(batch["embedding"]))
        for positions in group_positions_by_value(dimensions).values():
            rows = batch.take(positions)
            buckets = tables.buckets(_normalize_vectors(rows["embedding"]))
            buckets ^= np.asarray(rows["label_hash"])[:, None]
            yield rows["item"], rows["copies"], rows["embedding"], from_matrix(buckets)


def _count_edges(
    rows: pa.Table, pairs: Pairs, n_tables: int, threshold: float
) -> Sequence:
    items, copies, table_numbers = (
        np.asarray(rows[name]) for name in ("item", "copies", "table_number")
    )
    buckets = np.ascontiguousarray(to_matrix(rows["buckets"], n_tables).T)
    unit_vectors = _normalize_vectors(rows["embedding"])
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left, right in pairs:
        # Count each pair only in the first table where it collides.
        for prior_table in range(table_numbers[left].max(initial=0)):
            is_new_pair = (
                buckets[prior_table][left] != buckets[prior_table][right]
            ) | (table_numbers[left] <= prior_table)
            left = left[is_new_pair]
            right = right[is_new_pair]
        is_match = _cosine_similarities(unit_vectors, left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_edges(roots, left, right)
    has_links = n_links > 0
    return items[has_links], items[roots[has_links]], n_links[has_links]


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(left))
    batch_size = math.ceil(VALUES_PER_BATCH / unit_vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        similarities[batch] = np.einsum(
            "ij,ij->i", unit_vectors[left[batch]], unit_vectors[right[batch]]
        )
    return similarities
