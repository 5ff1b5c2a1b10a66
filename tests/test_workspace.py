"""Atomic table publishing and storage of shared state in the checkpoint directory."""

import sys
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from moodmill.operators.staging import literal_table
from moodmill.session import resolve_checkpoint_dir, ship_library
from moodmill.sources.folders import Folder
from moodmill.sources.workspace import Workspace


def test_publish_can_overwrite_its_source_table(spark, workspace):
    workspace.publish("numbers", spark.range(3))
    workspace.publish(
        "numbers", workspace.read("numbers").selectExpr("id", "id * 2 AS twice")
    )
    reopened = Workspace(spark, workspace.folder.path)
    assert sorted(reopened.read("numbers").collect()) == [(0, 0), (1, 2), (2, 4)]


def test_interrupted_write_preserves_previous_version(spark, workspace):
    workspace.publish("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), workspace.new_version("numbers") as version:
        spark.range(100).write.parquet(version.path)
        raise KeyboardInterrupt
    assert workspace.read("numbers").count() == 3
    assert workspace.publish("numbers", spark.range(5)).count() == 5


def test_unpublished_table_error_includes_table_name(workspace):
    with pytest.raises(FileNotFoundError, match="numbers"):
        workspace.read("numbers")


def test_csv_output_has_header_and_preserves_values(spark, workspace):
    rows = [(' a "b",\n雨\\', 0.1 + 0.2, True, [1.5]), (None, None, False, None)]
    df = literal_table(
        spark, rows, "text string, x double, flag boolean, centre array<double>"
    )
    published_df = workspace.publish("report", df.coalesce(1), "csv")
    assert published_df.collect() == [(*rows[0][:3], "[1.5]"), rows[1]]
    (csv_file,) = Path(workspace.require("report").path).glob("*.csv")
    assert csv_file.read_text().startswith("text,x,flag,centre\n")


def test_output_defaults_to_checkpoint_dir(spark):
    assert Workspace(spark).folder.path.startswith(resolve_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_library_is_shipped_to_executors_via_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr("moodmill.session._is_local", lambda spark: False)
    monkeypatch.setattr("moodmill.session._shipped_to", set())
    ship_library(spark)
    assert (Folder(spark, resolve_checkpoint_dir(spark)) / "code").entries()
    executor_sys_path = (
        spark.sparkContext.range(1).flatMap(lambda _: sys.path).collect()
    )
    archive = next(
        entry for entry in executor_sys_path if "moodmill-" in Path(entry).name
    )
    assert "moodmill/operators/batches.py" in zipfile.ZipFile(archive).namelist()
