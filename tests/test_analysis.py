"""End-to-end job tests with small ensembles, covering published tables and missing input."""

import numpy as np
import pytest

from moodmill import jobs
from moodmill.__main__ import main
from moodmill.operators.sampling import assign_stratified_splits
from moodmill.plans.dashboard import refresh_charts
from moodmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_equivalent_sql,
)

CONFUSION_MATRIX_CELLS = ("tn", "fp", "fn", "tp")


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_dashboard_tables_match_equivalent_sql(spark, request, workspace, data):
    data_dir = request.getfixturevalue(data)
    written = jobs.dashboard_tables_refresh(
        spark, data_dir, workspace.folder.path
    ).collect()
    assert len(written) == 8
    for name, n_rows, n_columns in written:
        expected = run_equivalent_sql(data_dir, name)
        df = workspace.read(name)
        assert (n_rows, n_columns) == (len(expected), len(df.columns))
        assert_same_rows(collect_rows(df), expected)


def test_refresh_continues_after_chart_failure(spark, workspace, caplog):
    workspace.publish(
        "prepared_survey", spark.range(3).selectExpr("double(id) AS phq9_total")
    )
    assert refresh_charts(workspace).collect() == [("score_distribution", 28, 4)]
    assert (
        "Chart daily_trend was not refreshed" in caplog.text
        and "phq_day" in caplog.text
    )


def test_cli_publishes_report(spark, odd_data, workspace, capsys):
    name = "severity_shares"
    main([name, odd_data, workspace.folder.path, "--chinese"])
    assert "重度抑郁" in capsys.readouterr().out
    assert_same_rows(
        collect_rows(workspace.read(name)), run_equivalent_sql(odd_data, name)
    )


def test_cli_filters_by_user_id(spark, odd_data, workspace):
    all_user_rows = run_equivalent_sql(odd_data, "user_trend")
    user_id = all_user_rows[0]["user_id"]
    main(["user_trend", odd_data, workspace.folder.path, "--user-id", str(user_id)])
    expected = [row for row in all_user_rows if row["user_id"] == user_id]
    assert_same_rows(collect_rows(workspace.read("user_trend")), expected)
    with pytest.raises(SystemExit):
        main(["daily_trend", odd_data, "--user-id", "1"])


def test_prepare_jobs_support_csv_output(spark, odd_data, workspace):
    jobs.survey_prepare(spark, odd_data, workspace.folder.path, "csv")
    jobs.posts_prepare(spark, odd_data, workspace.folder.path, "csv")
    for name in ("prepared_survey", "prepared_posts", "balanced_posts"):
        assert any(file.endswith(".csv") for file in workspace.require(name).entries())
    prepared = collect_rows(workspace.read("prepared_survey"))
    assert_same_rows(prepared, run_equivalent_sql(odd_data, "survey_prepare"))
    texts = {
        row["post_id"]: row["clean_text"]
        for row in run_equivalent_sql(odd_data, "described_posts")
    }
    assert (
        dict(workspace.read("prepared_posts").select("post_id", "clean_text").collect())
        == texts
    )


def test_source_check_publishes_schema_and_first_rows(
    spark, odd_data, workspace, caplog
):
    caplog.set_level("INFO", "moodmill")
    report = collect_by_key(
        jobs.source_check_report(spark, odd_data, workspace.folder.path), "dataset"
    )
    columns = [(1, "post_id", "bigint"), (2, "text", "string"), (3, "class", "string")]
    assert workspace.read("posts_raw_columns").collect() == columns
    first_rows = workspace.read("survey_raw_first_rows").collect()
    assert [row.response_id for row in first_rows] == report["survey_raw"]["first_ids"]
    assert "phq1" not in caplog.text
