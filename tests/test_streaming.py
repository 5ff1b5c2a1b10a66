"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from moodmill import jobs
from moodmill.operators import skew
from moodmill.operators.staging import literal_table
from moodmill.sources.tables import stream_table
from moodmill.sources.workspace import Workspace
from moodmill.streaming.posts import COUNTS_SCHEMA, QUARANTINE_SCHEMA
from moodmill.streaming.responses import keep_user_status
from moodmill.streaming.sinks import AppendTable, UpsertTable
from tests import odd_study
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_equivalent_sql,
    write_part,
    write_study,
)


def delete_last_commit(workspace):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(workspace.folder.path).glob("stream_checkpoints/*/commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        last_commit.unlink()


def make_upload(file_id, name, day, *lines):
    content = "\n".join(["text,class", *lines]).encode()
    uploaded_at = datetime(2024, 1, day)
    return {
        "file_id": file_id,
        "file_name": name,
        "uploaded_at": uploaded_at,
        "content": content,
    }


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_daily_mood", "survey_responses"),
        ("stream_user_status", "survey_responses"),
        ("stream_post_screening", "posts"),
    ],
)
def test_restarts_and_replays_are_idempotent(spark, tmp_path, workspace, name, table):
    tables = odd_study.make_tables()
    data_dir = write_study(tmp_path, segment_words=tables["segment_words"])
    for part in range(3):
        write_part(tmp_path, table, tables[table][part::3], part)
        result = getattr(jobs, name)(spark, data_dir, workspace.folder.path)
        if part == 1:
            delete_last_commit(workspace)
    assert_same_rows(collect_rows(result), run_equivalent_sql(data_dir, name))
    if table == "posts":
        counts = collect_rows(
            AppendTable(workspace, "screening_counts", COUNTS_SCHEMA).read()
        )
        n_dropped = sum(batch["dropped_without_text"] for batch in counts)
        assert n_dropped == len(tables["posts"]) - result.count()


def test_single_run_with_multiple_micro_batches(spark, tmp_path, workspace):
    for part in range(4):
        write_part(
            tmp_path, "survey_responses", odd_study.make_responses()[part::4], part
        )
    stream_df = stream_table(
        spark, str(tmp_path), "survey_responses", files_per_batch=1
    )
    status = keep_user_status(stream_df, workspace)
    assert len((workspace.folder / "user_status").entries()) == 4
    assert_same_rows(
        collect_rows(status), run_equivalent_sql(str(tmp_path), "stream_user_status")
    )


def test_scoring_persists_item_means_across_restarts(spark, tmp_path, workspace):
    responses = odd_study.make_responses()
    data_dir = write_study(tmp_path, survey_responses=responses)
    initial_rows = run_equivalent_sql(data_dir, "stream_survey_scoring")
    jobs.stream_survey_scoring(spark, data_dir, workspace.folder.path)
    delete_last_commit(workspace)

    def copy_subset_with_new_ids(rows):
        return [
            {**r, "response_id": -r["response_id"]}
            for r in rows
            if r["response_id"] % 3 == 1
        ]

    write_part(
        tmp_path, "survey_responses", copy_subset_with_new_ids(responses), part=1
    )
    result = jobs.stream_survey_scoring(spark, data_dir, workspace.folder.path)
    assert_same_rows(
        collect_rows(result), initial_rows + copy_subset_with_new_ids(initial_rows)
    )


def test_upsert_keeps_latest_upload_per_file_name(
    spark, tmp_path, workspace, monkeypatch
):
    # Synthetic uploads; each record's text identifies its source upload.
    batches = [
        [
            make_upload(1, "a", 2, "one", "one more"),
            make_upload(2, "b", 2, "two"),
            make_upload(9, "a", 1, "nine"),
        ],
        [
            make_upload(3, "a", 3, "three,x,surplus", "three"),
            make_upload(4, "b", 3),
            make_upload(5, "A", 1, "5"),
        ],
        [
            make_upload(6, "b", 1, "six"),
            make_upload(0, "a", 3, "zero"),
            make_upload(7, "A", 1, "seven"),
        ],
    ]
    original_new_version = Workspace.new_version

    def fail_before_last_write(self, name):
        if name.startswith("uploads_in_force"):
            raise OSError("stopped for the test")
        return original_new_version(self, name)

    for part, uploads in enumerate(batches):
        write_part(tmp_path, "post_exports", uploads, part)
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped for"
            ):
                patch.setattr(Workspace, "new_version", fail_before_last_write)
                jobs.stream_export_upsert(spark, str(tmp_path), workspace.folder.path)
        result = jobs.stream_export_upsert(spark, str(tmp_path), workspace.folder.path)
    assert sorted(result.collect()) == [
        ("A", 1, 7, "seven", None),
        ("a", 2, 3, "three", None),
    ]
    quarantine = AppendTable(workspace, "upload_quarantine", QUARANTINE_SCHEMA).read()
    assert quarantine.collect() == [(3, "a", 1, "three,x,surplus")]


def test_upserts_survive_compaction_and_reopening(spark, workspace):
    schema, expected = "key int, value int", {}
    changes = [{1: [1, 2], 2: [3]}, {1: [4]}, {2: [], 3: [5]}]
    changes += [{2: [6, 7]}, {3: []}, {1: [8], 2: []}]
    for batch_id, change in enumerate(changes):
        table_options = {"n_buckets": 2 + batch_id, "parts_before_compaction": 2}
        table = UpsertTable(workspace, "table", schema, "key", **table_options)
        updates = literal_table(
            spark, [(k, v) for k in change for v in change[k]], schema
        )
        table.upsert(
            batch_id, updates, literal_table(spark, [(k,) for k in change], "key int")
        )
        table.upsert(batch_id, literal_table(spark, [(9, 9)], schema))
        expected.update(change)
        assert sorted(table.read().collect()) == [
            (k, v) for k in expected for v in expected[k]
        ]


def test_batch_reads_and_compacts_only_affected_buckets(spark, workspace):
    table = UpsertTable(
        workspace, "table", "id bigint, n int", "id", 8, parts_before_compaction=2
    )
    table.upsert(0, spark.range(400).selectExpr("id", "0 AS n"))
    for batch_id in (1, 2):
        table.upsert(batch_id, spark.range(1).selectExpr("id", f"{batch_id} AS n"))
    matched_df = table.read_keys(spark.range(1))
    assert matched_df.collect() == [(0, 2)] and len(matched_df.inputFiles()) == 1
    compacted_files = [file for file in table.read().inputFiles() if "2-whole" in file]
    assert len(compacted_files) == 1 and table.read().count() == 400


def test_scoring_isolates_hot_keys_when_group_means_exceed_broadcast_limit(
    spark, odd_data, monkeypatch
):
    split_calls, split_groups = [], skew.split_groups
    skew_join = partial(skew.join_lookup, broadcast_rows=1, hot_rows=50)
    monkeypatch.setattr("moodmill.operators.imputation.join_lookup", skew_join)
    monkeypatch.setattr(
        skew,
        "split_groups",
        lambda *args: split_calls.append(args) or split_groups(*args),
    )
    scored = collect_rows(jobs.stream_survey_scoring(spark, odd_data))
    assert split_calls
    assert_same_rows(scored, run_equivalent_sql(odd_data, "stream_survey_scoring"))
