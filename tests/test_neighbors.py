"""Test nearest-neighbor search and oversampling against brute-force pairwise distances."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from moodmill import jobs
from moodmill.operators.batches import pack_lists, unpack_lists
from tests.support import (
    pairwise_distances,
    collect_by_key,
    to_dense_matrix,
    collect_rows,
    run_equivalent_sql,
)


def distance_ratios(neighbor_rows, id_col, ids, distances):
    """Validate neighbor rows and return each distance divided by the exact one at the same rank."""
    index_by_id = {id_: i for i, id_ in enumerate(ids)}
    rows_by_query = defaultdict(list)
    ratios = []
    for row in sorted(neighbor_rows, key=lambda row: row["neighbor_rank"]):
        rows_by_query[index_by_id[row[id_col]]].append(row)
    assert len(rows_by_query) == (len(ids) if len(ids) > 1 else 0)
    for query_idx, rows in rows_by_query.items():
        neighbors = [index_by_id[row["neighbor_id"]] for row in rows]
        expected = np.sort(np.delete(distances[query_idx], query_idx))[:5]
        assert [row["neighbor_rank"] for row in rows] == list(
            range(1, len(expected) + 1)
        )
        assert len(set(neighbors) - {query_idx}) == len(expected)
        actual = distances[query_idx, neighbors]
        assert [row["distance"] for row in rows] == pytest.approx(actual, abs=1e-9)
        ratios += list((actual + 1e-12) / (expected + 1e-12))
    return np.array(ratios)


@pytest.fixture(scope="module")
def crowded():
    """Return points with one discrete dimension and outliers; a third of them are identical."""
    rng = np.random.default_rng(9)
    points = np.column_stack([rng.standard_t(2, (900, 2)), rng.integers(-1, 2, 900)])
    points[::3] = points[0]
    return points


def test_minority_neighbors_match_brute_force(spark, medium_data):
    minority = [
        row
        for row in run_equivalent_sql(medium_data, "posts_feature_vectors")
        if row["class_label"]
    ]
    ids = [row["post_id"] for row in minority]
    vectors = to_dense_matrix(minority, minority[0]["dimensions"])
    exact = collect_rows(jobs.minority_neighbors(spark, medium_data))
    assert np.allclose(
        distance_ratios(exact, "post_id", ids, pairwise_distances(vectors[:, :6])), 1
    )

    # Projecting onto the span of the vectors preserves distances and drops thousands of columns.
    distances = pairwise_distances(np.linalg.qr(vectors.T, mode="r").T)
    approximate = collect_rows(jobs.minority_neighbors_approx(spark, medium_data))
    assert (
        distance_ratios(approximate, "post_id", ids, distances) <= 1.1
    ).mean() >= 0.97


def test_oversampling_interpolates_between_neighbors(spark, odd_data):
    posts = run_equivalent_sql(odd_data, "posts_feature_vectors")
    minority = [row for row in posts if row["class_label"]]
    n_features = posts[0]["dimensions"]
    index_by_id = {row["post_id"]: i for i, row in enumerate(minority)}
    vectors = to_dense_matrix(minority, n_features)
    distances = pairwise_distances(vectors)
    synthetic = collect_by_key(
        jobs.minority_oversample(spark, odd_data), "synthetic_no"
    )
    assert sorted(synthetic) == list(range(1, len(posts) - 2 * len(minority) + 1))
    for row in synthetic.values():
        base = index_by_id[row["base_id"]]
        neighbor = index_by_id[row["neighbor_id"]]
        assert (
            base != neighbor
            and distances[base, neighbor] <= np.sort(distances[base])[5] + 1e-9
        )
        assert row["class_label"] == 1 and 0 <= row["gap"] < 1
        assert row["indices"] == sorted(
            {*minority[base]["indices"], *minority[neighbor]["indices"]}
        )
        interpolated = vectors[base] + row["gap"] * (vectors[neighbor] - vectors[base])
        assert np.allclose(to_dense_matrix([row], n_features)[0], interpolated)


def test_indices_are_packed_in_two_bytes_each():
    column = pa.array([[9], [0, 5005], [], [300]])[1:]
    dtype = np.min_scalar_type(5006)
    packed = pack_lists(column, dtype)
    assert [len(row) for row in packed.to_pylist()] == [4, 0, 2]
    assert unpack_lists(packed, dtype).to_pylist() == column.to_pylist()
