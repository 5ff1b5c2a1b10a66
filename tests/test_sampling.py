"""Test that samples have exact sizes, look random and do not depend on input partitioning."""

from collections import Counter

import numpy as np
import pytest

from moodmill import jobs
from moodmill.operators.sampling import (
    assign_stratified_splits,
    add_oversampling_counts,
    repeat_rows,
    sample_rows,
    add_random_positions,
)
from tests.support import collect_by_key, collect_rows, run_equivalent_sql


def make_labelled_df(spark, positives, negatives):
    return spark.range(positives + negatives).selectExpr(
        "id", f"int(id < {positives}) AS label"
    )


def test_positions_are_a_permutation_of_each_stratum(spark):
    df = spark.range(500).selectExpr("id", "nullif(id % 7 div 3, 2) AS stratum")
    rows = collect_rows(add_random_positions(df, "id", ["stratum"]))
    for stratum, size in Counter(row["stratum"] for row in rows).items():
        rows_in_stratum = [row for row in rows if row["stratum"] == stratum]
        assert sorted(row["position"] for row in rows_in_stratum) == list(
            range(1, size + 1)
        )
        assert {row["stratum_rows"] for row in rows_in_stratum} == {size}


def test_splits_are_exact_random_and_independent_of_partitioning(spark):
    df = make_labelled_df(spark, 1001, 2004)
    splits = collect_by_key(assign_stratified_splits(df, "id", ["label"]), "id")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert (
            collect_by_key(
                assign_stratified_splits(df.repartition(9), "id", ["label"]), "id"
            )
            == splits
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")

    assert Counter(row["label"] for row in splits.values() if row["is_test"]) == {
        1: 201,
        0: 401,
    }
    fold_sizes = Counter((row["label"], row["fold"]) for row in splits.values())
    assert sorted(fold_sizes.values()) == [200] * 4 + [201, 400] + [401] * 4
    nested_sizes = Counter((row["fold"], row["inner_fold"]) for row in splits.values())
    assert (
        len(nested_sizes) == 25
        and max(nested_sizes.values()) - min(nested_sizes.values()) <= 2
    )
    fold_diffs = np.diff([splits[row_id]["fold"] for row_id in sorted(splits)]) % 5
    assert np.bincount(fold_diffs) / len(fold_diffs) == pytest.approx(
        [0.2] * 5, abs=0.03
    )


def test_sample_is_uniformly_distributed(spark):
    df = spark.range(20_000)
    sampled_ids = sorted(collect_by_key(sample_rows(df, "id", 1000), "id"))
    assert sampled_ids == sorted(
        collect_by_key(sample_rows(df.repartition(7), "id", 1000), "id")
    )
    assert np.bincount(np.array(sampled_ids) // 5000) == pytest.approx(
        [250] * 4, abs=50
    )
    assert (
        len(sampled_ids) == 1000
        and sample_rows(spark.range(3), "id", 1000).count() == 3
    )


def test_oversampling_balances_classes_with_replacement(spark):
    rows = collect_rows(
        add_oversampling_counts(make_labelled_df(spark, 2000, 3000), "id", "label")
    )
    copies = np.array([row["copies"] for row in rows if row["label"] == 1])
    assert (len(copies), copies.sum()) == (2000, 3000)
    assert (copies == 0).mean() == pytest.approx(np.exp(-1.5), abs=0.03)
    assert [row["copies"] for row in rows if row["label"] == 0] == [1] * 3000


@pytest.mark.parametrize("positives, negatives", [(0, 4), (4, 4), (5, 2)])
def test_oversampling_is_noop_without_positive_minority(spark, positives, negatives):
    balanced = add_oversampling_counts(
        make_labelled_df(spark, positives, negatives), "id", "label"
    )
    assert [row.copies for row in balanced.collect()] == [1] * (positives + negatives)


def test_repeat_rows_matches_copy_counts(spark):
    repeated = repeat_rows(
        spark.range(12).selectExpr("int(id) AS copies"), "copies", batch=4
    )
    assert Counter(row.copies for row in repeated.collect()) == {
        n: n for n in range(1, 12)
    }


def test_split_jobs_cover_all_prepared_rows(spark, odd_data):
    posts = run_equivalent_sql(odd_data, "described_posts")
    responses = run_equivalent_sql(odd_data, "scored_responses")
    labels = {row["post_id"]: row["class_label"] for row in posts}
    totals = {row["response_id"]: row["phq9_total"] for row in responses}
    for job in (jobs.posts_stratified_holdout, jobs.posts_stratified_folds):
        assert sorted(row[:2] for row in job(spark, odd_data).collect()) == sorted(
            labels.items()
        )

    splits = collect_by_key(
        jobs.survey_holdout_and_folds(spark, odd_data), "response_id"
    )
    assert splits.keys() == totals.keys()
    assert sum(row["is_test"] for row in splits.values()) == -(-len(totals) // 5)

    samples = jobs.model_input_samples(spark, odd_data).collect()
    assert {
        row.row_id: row.target for row in samples if row.source == "posts"
    } == labels
    sampled_totals = {
        row.row_id: row.target for row in samples if row.source == "survey"
    }
    assert sampled_totals == pytest.approx(totals)
