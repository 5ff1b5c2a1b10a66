"""Test nearest-neighbor search and near-duplicate vector detection against brute force."""

import math

import numpy as np
import pytest

from moodmill.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from moodmill.llm.posting_lists import PostingIndex, SearchPlan, find_nearest_neighbors
from moodmill.llm.stable_hashing import HashTables, group_similar_vectors
from tests.llm.support import (
    make_embeddings_df,
    sort_rows,
    reference_connected_components,
    collect_sorted_tuples,
)


def make_invalid_embeddings(dimension: int) -> list[tuple]:
    padding = [1.0] * (dimension - 1)
    vectors = [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [math.nan, *padding],
        [-math.inf, *padding],
    ]
    return [(100_000 + 100 * n, vector, 1) for n, vector in enumerate(vectors * 2)]


def make_clustered_vectors(
    n_vectors: int, dimension: int, n_clusters: int, noise_std: float
) -> np.ndarray:
    rng = np.random.default_rng(n_vectors)
    centers = rng.normal(size=(n_clusters, dimension))[
        rng.integers(n_clusters, size=n_vectors)
    ]
    return (
        (centers + noise_std * rng.normal(size=centers.shape))
        .astype(np.float32)
        .astype(float)
    )


def exact_neighbors(points: np.ndarray, query_id: int, k: int) -> list[int]:
    order = np.argsort(np.linalg.norm(points - points[query_id], axis=1), kind="stable")
    return order[order != query_id][:k].tolist()


@pytest.mark.parametrize("clusters, scanned_share", [(60, 0.1), (6000, 0.6)])
def test_meets_recall_target_on_held_out_queries(spark, clusters, scanned_share):
    points = make_clustered_vectors(6000, 24, clusters, 0.4)
    rows = zip(range(6000), points.tolist(), [1] * 6000)
    vectors_df = make_embeddings_df(spark, [*rows, *make_invalid_embeddings(24)])
    index = PostingIndex.build(vectors_df, list_size=32)
    plan = index.tune(vectors_df.filter("vec_id % 30 = 1"), k=10)
    actual = collect_sorted_tuples(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 10, plan)
    )
    assert len(actual) == 1200 and index.members.sum() == 6000 < index.sizes.sum()
    for query_id, _, neighbor_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(points[query_id] - points[neighbor_id]), rel=1e-14
        )
    ground_truth = {
        query_id: exact_neighbors(points, query_id, 10)
        for query_id in range(0, 6000, 50)
    }
    assert (
        np.mean(
            [
                neighbor_id in ground_truth[query_id]
                for query_id, _, neighbor_id, _ in actual
            ]
        )
        >= 0.9
    )
    distances = index.graph.value.search(points[::50], plan.width)[1]
    mean_lists_probed = (
        (distances <= plan.ratio**2 * distances[:, :1]).sum(axis=1).mean()
    )
    assert mean_lists_probed < scanned_share * len(index.sizes)


def test_skewed_posting_list_is_sharded_and_ties_break_by_lowest_id(spark):
    points = make_clustered_vectors(600, 8, 600, 0)
    points[::3] = points[0]
    vectors_df = make_embeddings_df(
        spark, zip(range(600), points.tolist(), [None] * 600)
    )
    plan = SearchPlan(width=600, ratio=math.inf, recall=1)
    actual_df = PostingIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0"), 10, plan, 16
    )
    assert collect_sorted_tuples(actual_df.drop("score")) == sort_rows(
        (query_id, rank, neighbor_id)
        for query_id in range(0, 600, 100)
        for rank, neighbor_id in enumerate(exact_neighbors(points, query_id, 10), 1)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0], 1),
        (1, [4.0, 4.0], 1),
        (1, [4.0, 4.0], 1),
        (2, [1.0, 0.0], None),
    ]
    invalid_rows = [
        (None, [1.0, 0.0], 1),
        (3, [1.0, 0.0, 0.0], 1),
        *make_invalid_embeddings(2),
    ]
    all_neighbors = [(0, 1, 2, 0.0), (0, 2, 1, 5.0)]
    for input_rows, expected in [
        (rows + invalid_rows, all_neighbors),
        (rows[:1], []),
        ([], []),
    ]:
        vectors_df = make_embeddings_df(spark, input_rows)
        assert (
            collect_sorted_tuples(
                find_nearest_neighbors(
                    vectors_df, vectors_df.filter("vec_id % 100 = 0")
                )
            )
            == expected
        )
    assert (
        find_nearest_neighbors(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, [])
        ).count()
        == 0
    )


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = make_clustered_vectors(8000, 12, 8000, 0)
    graph = CentroidGraph.over(fit_balanced_centroids(points, 250, seed=1))
    nearest = (
        (graph.centroids**2).sum(axis=1) - 2 * points @ graph.centroids.T
    ).argmin(axis=1)
    assert np.bincount(nearest).max() < 2 * 32
    assert np.mean(graph.search(points, 12)[0][:, 0] == nearest) > 0.98


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_edge_counts_and_components_match_brute_force(spark, block_rows):
    points = np.vstack(
        [
            make_clustered_vectors(300, 16, 60, 0.13),
            make_clustered_vectors(150, 16, 1, 0.13),
        ]
    )
    points[400:] = points[400] * np.tile([[1], [4]], (25, 1))
    labels = [None if n % 41 == 0 else int(n % 7 == 0) for n in range(450)]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    same_label = np.array([[a is not None and a == b for b in labels] for a in labels])
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98) & same_label & ~np.eye(450, dtype=bool)
    )
    components = reference_connected_components(
        range(450), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in range(450)
    ]

    isolated_rows = [
        *make_invalid_embeddings(16),
        (None, points[1].tolist(), 0),
        (700, [*points[1].tolist(), 0.0], 0),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows] + [
        (800, 1, 800, True)
    ] * 2
    rows = [
        *zip(range(450), points.tolist(), labels),
        *isolated_rows,
        *[(800, [3e38, 1e-40], 5)] * 2,
    ]
    actual_df = group_similar_vectors(
        make_embeddings_df(spark, rows), block_rows=block_rows
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(make_embeddings_df(spark, [])).count() == 0


@pytest.mark.parametrize("n_vectors", [1000, 10**9])
def test_lsh_false_negative_rate_at_threshold_matches_target(n_vectors):
    planes = np.linalg.qr(np.random.default_rng(0).normal(size=(3000, 64, 2)))[0]
    left = planes[..., 0]
    right = planes @ [0.98, math.sqrt(1 - 0.98**2)]
    hash_tables = HashTables.sized_for(n_vectors, 0.98, miss_chance=0.1, seed=1)
    false_negative_rate = (
        (hash_tables.buckets(left) != hash_tables.buckets(right)).all(axis=1).mean()
    )
    assert 0.05 < false_negative_rate < 0.13
