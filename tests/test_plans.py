"""Test the physical plan properties that determine how jobs perform at scale."""

import re

import numpy as np
import pytest

from moodmill import jobs
from moodmill.operators.sampling import sample_rows
from moodmill.operators.segmentation import Segmenter
from moodmill.operators.skew import join_lookup
from moodmill.operators.staging import (
    collect_if_small,
    literal_table,
    materialize_as_parquet,
)
from moodmill.plans.uploads.ingest import load_records, parse_post_records
from moodmill.sources.schemas import PHQ9_ITEMS
from moodmill.sources.tables import read_table


@pytest.fixture
def plan_of(spark, small_data, capsys):
    """Yield a function that returns a job's physical plan with auto broadcast joins disabled."""

    def explain_job(name):
        result = getattr(jobs, name)(spark, small_data)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain_job
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_reports_prune_unused_columns(plan_of):
    assert get_scanned_columns(plan_of("severity_shares")) == {"sex", *PHQ9_ITEMS}
    assert "text" not in get_scanned_columns(plan_of("classifier_confusion"))


def test_materialized_parquet_supports_column_pruning(spark, capsys):
    wide_df = materialize_as_parquet(
        spark.range(3).selectExpr("id", "repeat('x', 1000) AS text")
    )
    wide_df.select("id").explain("formatted")
    assert (
        get_scanned_columns(capsys.readouterr().out) == {"id"} and wide_df.count() == 3
    )


def test_group_mean_imputation_does_not_shuffle_responses(plan_of):
    assert "hashpartitioning" not in plan_of("survey_group_mean_fill")


def test_stratified_folds_push_down_class_filter_and_skip_text_cleaning(plan_of):
    plan = plan_of("posts_stratified_folds")
    assert "In(class, [non-suicide,suicide])" in plan
    assert "regexp_replace" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "posts_keyword_counts",
        "posts_lexicon_scores",
        "positive_top_terms",
        "frequent_terms_approx",
    ],
)
def test_text_is_cleaned_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("http|www") == 1 and "EvalPython" not in plan


def test_chinese_segmentation_evaluates_python_udf_once(plan_of):
    assert plan_of("posts_segment_chinese").count(") ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name, n_tables", [("export_numeric_features", 1), ("export_schema_report", 2)]
)
def test_each_upload_table_is_decoded_once(plan_of, name, n_tables):
    plan = plan_of(name)
    assert plan.count("ISO-8859-1") == plan.count("ReadSchema") == n_tables


@pytest.mark.parametrize("name", ["minority_neighbors"])
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_sample_rows_prefilters_before_final_merge(spark, capsys):
    sample_rows(spark.range(0, 1_000_000, numPartitions=20), "id", 1000).explain()
    (fraction,) = re.findall(r"Filter.* < ([\d.E-]+)\)", capsys.readouterr().out)
    assert float(fraction) * 1_000_000 < 1200


def test_valid_and_quarantined_records_are_parsed_once(spark, small_data, workspace):
    parsed_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    records = parse_post_records(read_table(spark, small_data, "post_exports"))
    loaded = load_records(
        records.mapInArrow(count_rows, records.schema), ["text"], "kept", workspace
    )
    assert (
        parsed_count.value == loaded.count() + workspace.read("kept_quarantine").count()
    )


def test_join_is_salted_when_lookup_exceeds_broadcast_bytes(spark, monkeypatch, capsys):
    monkeypatch.setattr("moodmill.operators.staging.BROADCAST_BYTES", 1000)
    lookup = spark.range(3).selectExpr(
        "id AS key", "repeat(string(id), 2000) AS payload"
    )
    assert (
        collect_if_small(lookup) is None
        and len(collect_if_small(lookup.select("key"))) == 3
    )
    skewed_df = spark.range(300).selectExpr("if(id < 5, id, 0) AS key")
    joined = join_lookup(skewed_df, lookup, ["key"], hot_rows=100)
    joined.explain()
    assert "_salt" in capsys.readouterr().out
    assert (joined.count(), joined.filter("startswith(payload, key)").count()) == (
        300,
        298,
    )


def test_large_dictionary_avoids_per_row_regex_compilation(spark, capsys):
    dictionary = literal_table(
        spark, [("心情", 3), ("心情好", 1)], "word string, frequency bigint"
    )
    texts = spark.range(3).selectExpr("id", "'心情好ok心情' AS text")
    segmented = Segmenter(dictionary, broadcast_rows=1).longest_match(
        texts, "id", "text", "tokens"
    )
    segmented.explain()
    assert "concat_ws" not in capsys.readouterr().out
    assert [row.tokens for row in segmented.collect()] == [["心情好", "ok", "心情"]] * 3
