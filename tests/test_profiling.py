"""Test descriptive statistics, column helpers and sketch error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from moodmill import jobs
from moodmill.functions.numeric import band, to_double_or_zero
from moodmill.operators.columns import (
    MissingInputError,
    Uniform,
    ensure_columns,
    get_first_existing_column,
)
from moodmill.operators.evaluation import approximate_auc, binary_metrics
from moodmill.operators.moments import correlation_matrix, add_linear_fit, standardize
from moodmill.operators.profiling import (
    describe,
    histogram,
    unpivot_measures,
    schema_report,
)
from moodmill.operators.staging import literal_table
from moodmill.operators.terms import frequent_terms
from moodmill.sources.schemas import PHQ9_ITEMS, TABLE_SCHEMAS
from tests import odd_study
from tests.support import collect_by_key, roc_auc, collect_rows, run_equivalent_sql


def make_values_df(spark, values, dtype="double"):
    return literal_table(
        spark, [("group", value) for value in values], f"key string, x {dtype}"
    )


def test_quantiles_interpolate_linearly(spark):
    values = unpivot_measures(
        make_values_df(spark, [1, 2, 3, 4, 10, None, float("nan")]), ["x"]
    )
    summary = describe(values, {"p95": 0.95, "p100": 1.0}).first()
    assert (summary.n_values, summary.p95, summary.p100) == pytest.approx((5, 8.8, 10))


def test_constant_column_has_no_variance_correlation_or_slope(spark):
    df = spark.range(7).selectExpr("0.1D AS x", "double(id) AS y")
    scaled = np.array(
        standardize(df, ["x", "y"]).select("x_scaled", "y_scaled").collect()
    )
    assert scaled.mean(axis=0) == pytest.approx([0, 0])
    assert scaled.std(axis=0) == pytest.approx([0, 1])
    correlations = correlation_matrix(df, ["x", "y"]).dropna()
    assert correlations.collect() == [("y", "y", 1.0)]
    assert {row.fitted for row in add_linear_fit(df, "x", "y").collect()} == {3.0}


def test_histogram_bin_edges(spark):
    def get_nonempty_bins(values):
        bins = collect_rows(histogram(make_values_df(spark, values), ["key"], "x"))
        assert len(bins) == 20
        return {row["bin"]: row["n_cases"] for row in bins if row["n_cases"]}

    assert get_nonempty_bins([0, 0.1 + 0.2, 0.3 - 1e-12, 0.3 - 1e-6, 2]) == {
        1: 1,
        3: 1,
        4: 2,
        20: 1,
    }
    assert get_nonempty_bins([7, 7]) == {11: 2}


def test_banding_and_numeric_casting(spark):
    df = make_values_df(spark, [4.9, 5, None, float("nan")])
    bands = df.select(
        band("x", [5], ["low", "high"]), band("x", [5], ["low", "high"], True)
    )
    assert bands.collect() == [
        ("low", "low"),
        ("high", "low"),
        (None, None),
        (None, None),
    ]
    numeric_df = make_values_df(spark, ["2.5", "many", "NaN", None], "string").select(
        to_double_or_zero("x")
    )
    assert [value for (value,) in numeric_df.collect()] == [2.5, 0, 0, 0]


def test_column_helpers(spark):
    df = spark.range(400).selectExpr("id", "1 AS phq1", "2 AS `phq.day`", "3 AS q10")
    assert get_first_existing_column(df, ["text", "q10", "id"]) == "q10"
    assert schema_report(df).first() == (1, "id", "bigint")
    with pytest.raises(MissingInputError, match="clean_text"):
        get_first_existing_column(df, ["clean_text"])
    defaults = {"phq1": 9, "note": "", "count": Uniform(0, 6, whole_numbers=True)}
    filled_df = ensure_columns(df, defaults, "id").select(*defaults)
    assert set(filled_df.collect()) == {(1, "", count) for count in range(6)}


def test_null_counts(spark, odd_data):
    tables = odd_study.make_tables()
    null_counts = jobs.source_null_counts(spark, odd_data).collect()
    assert len(null_counts) == len(TABLE_SCHEMAS["survey_responses"]) + len(
        TABLE_SCHEMAS["posts"]
    )
    for table, column, n_rows, n_null, null_fraction in null_counts:
        values = [record.get(column) for record in tables[table]]
        n_missing = sum(value is None or value != value for value in values)
        assert (n_rows, n_null, null_fraction) == (
            len(values),
            n_missing,
            n_missing / len(values),
        )


def test_approx_percentiles_are_within_rank_error_bound(spark, medium_data):
    responses = pq.read_table(f"{medium_data}/survey_responses.parquet").to_pandas()
    measures = dict(
        responses.items(), raw_total=responses[list(PHQ9_ITEMS)].sum(axis=1)
    )
    posts = pq.read_table(f"{medium_data}/posts.parquet").to_pandas()
    measures["text_length"] = posts.text.str.len()
    estimates = jobs.source_quantiles_approx(spark, medium_data).collect()
    assert len(estimates) == 43 * 4
    for measure, percentile, n_values, estimate in estimates:
        values = np.sort(measures[measure].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert n_values == len(values)
        assert np.abs(ranks - percentile / 100 * n_values).min() <= 0.001 * n_values + 1


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_approx_daily_users_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    users_by_day = defaultdict(list)
    responses = pq.read_table(f"{data_dir}/survey_responses.parquet")
    for response in responses.select(["phq_day", "user_id"]).to_pylist():
        users_by_day[response["phq_day"]].append(response["user_id"])
    estimates = collect_by_key(jobs.daily_users_approx(spark, data_dir), "phq_day")
    assert estimates.keys() == users_by_day.keys() - {None}
    for day, row in estimates.items():
        assert row["n_responses"] == len(users_by_day[day])
        assert row["users"] == pytest.approx(
            len(set(users_by_day[day]) - {None}), rel=0.05
        )


def test_approx_frequent_terms_are_within_error_bounds(spark, medium_data):
    exact = {0: Counter(), 1: Counter()}
    for row in run_equivalent_sql(medium_data, "post_terms"):
        exact[row["class_label"]][row["term"]] += row["term_count"]
    estimates = collect_rows(jobs.frequent_terms_approx(spark, medium_data))
    for label, counts in exact.items():
        class_rows, total = [
            row for row in estimates if row["class_label"] == label
        ], counts.total()
        expected_terms = {
            term for term, count in counts.items() if count >= 0.001 * total
        }
        assert expected_terms <= {row["term"] for row in class_rows}
        for row in class_rows:
            assert row["class_terms"] == total and counts[row["term"]] >= 0.0005 * total
            assert abs(row["occurrences"] - counts[row["term"]]) <= 0.0002 * total


def test_frequent_terms_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    term_expr = "if(id % 1000 = 0, 'frequent', if(id % 2500 = 1, 'rare', string(id)))"
    documents = spark.range(500_000).selectExpr(
        "0 AS key", f"array({term_expr}) AS terms"
    )
    (actual,) = collect_rows(frequent_terms(documents, "terms", "key", 0.001))
    assert (actual["term"], actual["occurrences"]) == (
        "frequent",
        pytest.approx(500, abs=100),
    )


def test_auc_with_narrow_score_range(spark):
    rng = np.random.default_rng(8)
    labels = rng.integers(2, size=7000)
    scores = 0.5 + 1e-9 * np.round(rng.normal(labels), 2)
    rows = [("m", *pair) for pair in zip(labels.tolist(), scores.tolist())]
    predictions = literal_table(spark, rows, "model string, actual int, score double")
    expected = roc_auc(labels, scores)
    assert binary_metrics(predictions, ["model"]).first().auc == pytest.approx(expected)
    assert approximate_auc(predictions, ["model"]).first().auc == pytest.approx(
        expected, abs=0.001
    )


def test_approx_auc_matches_exact_fold_metrics(spark, odd_data):
    estimates = {
        row[:2]: row for row in jobs.classifier_auc_approx(spark, odd_data).collect()
    }
    exact = run_equivalent_sql(odd_data, "classifier_fold_metrics")
    assert len(estimates) == len(exact) and estimates["flat", 1].auc == 0.5
    for fold in exact:
        estimate = estimates[fold["model"], fold["fold"]]
        assert (estimate.positives, estimate.negatives) == (
            fold["positives"],
            fold["negatives"],
        )
        assert estimate.auc == pytest.approx(fold["auc"], abs=0.001)
