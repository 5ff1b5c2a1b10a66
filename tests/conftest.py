"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from moodmill.session import build_session
from moodmill.sources.schemas import TABLE_SCHEMAS
from moodmill.sources.workspace import Workspace
from tests import odd_study
from tests.support import write_study


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("odd"), **odd_study.make_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_study(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))
