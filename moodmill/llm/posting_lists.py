"""Approximate nearest neighbour search using balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample, and each vector is assigned to the posting list of its
nearest centroid. Vectors near a boundary are replicated to neighbouring lists. A query searches
the centroid graph and probes only the lists whose centroid distance is within a given ratio of
the nearest centroid's. The ratio and beam width are tuned to the smallest values that reach the
target recall on a sample of the queries, measured against brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, explode, expr

from moodmill.functions.randomness import DEFAULT_SEED
from moodmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_positions,
    flag_run_starts,
)
from moodmill.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from moodmill.llm.tasks import Batches, map_batches, materialize
from moodmill.llm.vectors import is_valid_vector
from moodmill.operators.batches import flatten_lists, to_matrix
from moodmill.operators.ordering import top_n_per_group
from moodmill.operators.sampling import sample_rows
from moodmill.operators.staging import literal_table, repartition_if_small

log = logging.getLogger(__name__)

LIST_SIZE = 128
# Maximum sample size (rows * dimension) for fitting centroids; this also caps the centroid count.
SAMPLE_VALUES = 2**23
SAMPLE_PER_LIST = 64
# Longer posting lists are split into shards of about this size, scanned by separate tasks.
SHARD_SIZE = 2048
REPLICAS = 4
BOUNDARY_RATIO = 1.1
POSTING_WIDTH = 12
TARGET_RECALL = 0.97
TUNING_QUERIES = 200
VALUES_PER_BATCH = 2**18

CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchPlan:
    """The beam width, the maximum centroid distance ratio, and the recall measured with them."""

    width: int
    ratio: float
    recall: float


@dataclass(frozen=True)
class PostingIndex:
    """An index of ``vectors`` with their assigned posting ``lists``, plus the centroid graph.

    ``sizes`` counts the postings in each list, and ``members`` counts the distinct ids for which
    it is the primary (nearest) list.
    """

    vectors: DataFrame
    graph: Broadcast
    dimension: int
    sizes: np.ndarray
    members: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, list_size: int = LIST_SIZE, seed: int = DEFAULT_SEED
    ) -> PostingIndex | None:
        """Index the valid vectors of the most common dimension; return ``None`` if there are none."""
        dimension_counts = (
            vectors.filter(is_valid_vector())
            .groupBy(F.size("embedding").alias("dimension"))
            .count()
        )
        most_common = dimension_counts.orderBy(desc("count"), "dimension").first()
        if most_common is None:
            return None
        dimension, n_vectors = most_common
        valid_vectors = _filter_valid_vectors(vectors, dimension)
        n_lists = math.ceil(n_vectors / list_size)
        sample_size = min(n_lists * SAMPLE_PER_LIST, SAMPLE_VALUES // dimension)
        sample = (
            sample_rows(valid_vectors, "vec_id", sample_size, seed)
            .toArrow()
            .sort_by("vec_id")
        )
        n_lists = min(n_lists, math.ceil(len(sample) / 4))
        centroids = fit_balanced_centroids(
            to_matrix(sample["embedding"], dimension), n_lists, seed
        )
        graph = vectors.sparkSession.sparkContext.broadcast(
            CentroidGraph.over(centroids)
        )

        indexed = materialize(
            _add_posting_lists(
                repartition_if_small(valid_vectors),
                lambda points: _assign_posting_lists(graph.value, points),
            )
        )
        list_stats = (
            indexed.selectExpr("vec_id", "posexplode(lists) AS (choice, list)")
            .groupBy("list")
            .agg(count("*"), expr("count(DISTINCT if(choice = 0, vec_id, NULL))"))
            .toArrow()
        )
        list_ids, *counts = map(np.asarray, list_stats.columns)
        sizes, member_counts = (
            np.bincount(list_ids, n, n_lists).astype(np.int64) for n in counts
        )
        return cls(indexed, graph, dimension, sizes, member_counts)

    def tune(
        self, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
    ) -> SearchPlan:
        """Find the narrowest plan that reaches ``target_recall`` on ``TUNING_QUERIES`` sampled queries."""
        sample = sample_rows(
            _filter_valid_vectors(queries, self.dimension), "vec_id", TUNING_QUERIES
        ).toArrow()
        query_ids, unique_idx = np.unique(
            np.asarray(sample["vec_id"]), return_index=True
        )
        points = to_matrix(sample["embedding"], self.dimension)[unique_idx]
        ground_truth = broadcast(materialize(self.exact_search(query_ids, points, k)))
        ground_truth = self.vectors.join(ground_truth, "vec_id").dropDuplicates(
            ["query_id", "vec_id"]
        )
        ground_truth = ground_truth.select("query_id", "lists").toArrow()
        # The initial beam must cover enough lists with primary members to return k results.
        beam_width = max(16, k + 1 + int((self.members == 0).sum()))
        if not len(ground_truth):
            return SearchPlan(beam_width, 1.0, 1.0)

        neighbor_idx, list_ids = flatten_lists(ground_truth["lists"])
        query_idx = np.searchsorted(query_ids, np.asarray(ground_truth["query_id"]))[
            neighbor_idx
        ]
        while True:
            candidate_lists, distances = self.graph.value.search(points, beam_width)
            ratios = np.full((len(query_ids), len(self.sizes)), np.inf)
            np.put_along_axis(
                ratios,
                candidate_lists,
                _distance_ratios(candidate_lists, distances, self.members, k),
                axis=1,
            )
            required_ratios = np.full(len(ground_truth), np.inf)
            np.minimum.at(required_ratios, neighbor_idx, ratios[query_idx, list_ids])
            ratio = max(
                1.0,
                np.sort(required_ratios)[
                    math.ceil(target_recall * len(required_ratios)) - 1
                ],
            )
            if math.isfinite(ratio) or beam_width >= len(self.sizes):
                return SearchPlan(
                    beam_width, float(ratio), float(np.mean(required_ratios <= ratio))
                )
            beam_width *= 2

    def search(
        self, queries: DataFrame, k: int, plan: SearchPlan, shard_size: int = SHARD_SIZE
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``."""
        spark = queries.sparkSession
        graph = self.graph
        member_counts = self.members

        def select_lists(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            candidate_lists, distances = graph.value.search(points, plan.width)
            return (
                candidate_lists,
                _distance_ratios(candidate_lists, distances, member_counts, k)
                <= plan.ratio,
            )

        shard_counts = [
            (list_id, math.ceil(size / shard_size))
            for list_id, size in enumerate(self.sizes)
            if size
        ]
        shard_lookup = broadcast(
            literal_table(spark, shard_counts, "list int, n_shards int")
        )

        def assign_shards(df: DataFrame, shard_expr: str, is_query: bool) -> DataFrame:
            exploded = df.withColumn("list", explode("lists")).join(
                shard_lookup, "list"
            )
            routing_exprs = f"{shard_expr} AS shard", f"{is_query} AS is_query"
            return exploded.selectExpr("list", *routing_exprs, "vec_id", "embedding")

        postings = assign_shards(
            self.vectors, "pmod(hash(vec_id, embedding), n_shards)", False
        )
        probes = _add_posting_lists(
            _filter_valid_vectors(queries, self.dimension), select_lists
        )
        probes = assign_shards(probes, "explode(sequence(0, n_shards - 1))", True)
        colocated = postings.union(probes).repartition("list", "shard")
        colocated = colocated.sortWithinPartitions(
            "list", "shard", "is_query", "vec_id"
        )
        return _scan_and_rank(
            colocated, partial(_scan_shards, dimension=self.dimension, k=k), k
        )

    def exact_search(
        self, query_ids: np.ndarray, points: np.ndarray, k: int
    ) -> DataFrame:
        """Run a brute-force ``search`` for a small set of queries, broadcast to every task."""
        dimension = self.dimension
        queries_broadcast = self.vectors.sparkSession.sparkContext.broadcast(points)

        def scan_batches(batches: Batches) -> Iterator[Sequence]:
            for batch in batches:
                yield from _find_nearest_candidates(
                    query_ids,
                    queries_broadcast.value,
                    *_extract_ids_and_points(batch, dimension),
                    k,
                )

        return _scan_and_rank(self.vectors.drop("lists"), scan_batches, k)


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (exact Euclidean distance). Ties go
    to the smaller id, and a query never matches its own id. If there are fewer than ``k``
    candidates, all are returned. Rows are excluded if their id is null, or their vector is null,
    zero, has non-finite values or differs from the most common dimension. Rows with the same id
    are deduplicated, keeping the smallest distance.
    """
    index = PostingIndex.build(vectors)
    if index is None:
        return _rank_candidates(
            literal_table(vectors.sparkSession, [], CANDIDATES_SCHEMA), k
        )
    plan = index.tune(queries, k, target_recall)
    log.info("Searching %d lists by %s", len(index.sizes), plan)
    return index.search(queries, k, plan)


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = vectors.filter(
        is_valid_vector() & (F.size("embedding") == dimension)
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id)", "cast(embedding AS array<double>)"
    )


def _extract_ids_and_points(
    batch: pa.RecordBatch, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(batch["vec_id"]), to_matrix(batch["embedding"], dimension)


def _add_posting_lists(df: DataFrame, select_lists: Callable) -> DataFrame:
    """Add a ``lists`` column. ``select_lists`` maps points to candidate lists and a selection mask."""

    def add_lists(batches: Batches) -> Iterator[Sequence]:
        for batch in filter(len, batches):
            list_ids, is_selected = select_lists(to_matrix(batch["embedding"], -1))
            yield *batch.columns, to_list_array(
                list_ids[is_selected], lengths_to_offsets(is_selected.sum(axis=1))
            )

    return map_batches(
        df, add_lists, "vec_id bigint, embedding array<double>, lists array<int>"
    )


def _assign_posting_lists(
    graph: CentroidGraph, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each point to its nearest list and to replica lists within ``BOUNDARY_RATIO``.

    A list is skipped if it lies in the same direction as an already selected replica, meaning
    their centroids are less than 60 degrees apart as seen from the nearest centroid.
    """
    list_ids, distances = graph.search(points, POSTING_WIDTH)
    is_selected = distances <= BOUNDARY_RATIO**2 * distances[:, :1]
    for rank in range(2, list_ids.shape[1]):
        is_selected[:, rank] &= is_selected[:, :rank].sum(axis=1) < REPLICAS
        for prev_rank in range(1, rank):
            row_idx = np.flatnonzero(is_selected[:, rank] & is_selected[:, prev_rank])
            primary, replica, candidate = (
                graph.centroids[list_ids[row_idx, i]] for i in (0, prev_rank, rank)
            )
            min_separation = np.minimum(
                squared_distances(primary, replica),
                squared_distances(primary, candidate),
            )
            is_selected[row_idx, rank] = (
                squared_distances(replica, candidate) >= min_separation
            )
    return list_ids, is_selected


def _distance_ratios(
    list_ids: np.ndarray, distances: np.ndarray, member_counts: np.ndarray, k: int
) -> np.ndarray:
    """Return each list's distance relative to the nearest, or 1 if it is needed for ``k`` results."""
    ratios = np.sqrt(distances) / np.maximum(np.sqrt(distances[:, :1]), 1e-100)
    return np.where(
        np.cumsum(member_counts[list_ids], axis=1) - member_counts[list_ids] <= k,
        1,
        ratios,
    )


def _scan_shards(batches: Batches, dimension: int, k: int) -> Iterator[Sequence]:
    """Buffer each shard's postings, which must come first, then stream its queries against them."""
    current_shard = None
    buffered_ids = None
    buffered_points = None
    for batch in filter(len, batches):
        keys = [np.asarray(batch[name]) for name in ("list", "shard", "is_query")]
        ids, points = _extract_ids_and_points(batch, dimension)
        bounds = np.append(np.flatnonzero(flag_run_starts(*keys)), len(batch))
        for run in map(slice, bounds[:-1], bounds[1:]):
            *shard_key, is_query = (key[run.start] for key in keys)
            if shard_key != current_shard:
                current_shard = shard_key
                buffered_ids = ids[:0]
                buffered_points = points[:0]
            if is_query:
                yield from _find_nearest_candidates(
                    ids[run], points[run], buffered_ids, buffered_points, k
                )
            else:
                is_distinct = flag_run_starts(ids[run])
                is_distinct[1:] |= np.diff(points[run], axis=0).any(axis=1)
                buffered_ids = np.append(buffered_ids, ids[run][is_distinct])
                buffered_points = np.vstack([buffered_points, points[run][is_distinct]])


def _find_nearest_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> Iterator[Sequence]:
    """Prefilter the possible top ``k`` with a matrix product, then compute their exact distances."""
    if not len(ids):
        return
    squared_norms = (points**2).sum(axis=1)
    block_size = VALUES_PER_BATCH // len(ids) + 1
    cutoff_rank = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        block_ids = query_ids[start : start + block_size]
        approx_scores = squared_norms - 2 * block @ points.T
        tolerance = 1e-12 * (squared_norms.max() + (block**2).sum(axis=1))
        threshold = (
            np.partition(approx_scores, cutoff_rank, axis=1)[:, cutoff_rank] + tolerance
        )
        query_idx, point_idx = np.nonzero(
            (approx_scores <= threshold[:, None]) & (block_ids[:, None] != ids)
        )
        n_chunks = len(query_idx) * points.shape[1] // VALUES_PER_BATCH + 1
        for query_chunk, point_chunk in zip(
            np.array_split(query_idx, n_chunks), np.array_split(point_idx, n_chunks)
        ):
            scores = np.sqrt(squared_distances(block[query_chunk], points[point_chunk]))
            yield block_ids[query_chunk], ids[point_chunk], scores


def _keep_local_top_k(candidates: Iterator[Sequence], k: int) -> Iterator[Sequence]:
    """Prune a task's buffered candidates to the top ``k`` per query before the shuffle."""

    def select_top_k(chunks: list[Sequence]) -> list[np.ndarray]:
        query_ids, ids, scores = map(np.concatenate, zip(*chunks))
        order = np.lexsort((scores, ids, query_ids))
        order = order[flag_run_starts(query_ids[order], ids[order])]
        order = order[np.lexsort((scores[order], query_ids[order]))]
        order = order[
            segment_positions(np.unique(query_ids[order], return_counts=True)[1]) < k
        ]
        return [query_ids[order], ids[order], scores[order]]

    chunks, n_buffered = [], 0
    for chunk in candidates:
        chunks.append(chunk)
        if (n_buffered := n_buffered + len(chunk[0])) >= VALUES_PER_BATCH:
            yield select_top_k(chunks)
            chunks, n_buffered = [], 0
    if chunks:
        yield select_top_k(chunks)


def _scan_and_rank(df: DataFrame, scan_batches: Callable, k: int) -> DataFrame:
    return _rank_candidates(
        map_batches(
            df,
            lambda batches: _keep_local_top_k(scan_batches(batches), k),
            CANDIDATES_SCHEMA,
        ),
        k,
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
