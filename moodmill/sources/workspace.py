"""A job's output directory of named, versioned tables that are replaced atomically."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType, StructType

from moodmill.functions.sql import quote_identifier
from moodmill.session import run_concurrently, resolve_checkpoint_dir
from moodmill.sources.folders import Folder
from moodmill.sources.tables import CSV_DIALECT

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
DESCRIPTION_FILE = "_table.json"
FORMAT_OPTIONS = {"csv": CSV_DIALECT}
# Nulls are written as empty fields and empty strings as "". By default, Spark reads both as null.
READ_OPTIONS = {"csv": {"nullValue": "\0"}}


class Workspace:
    """A directory of tables and models, versioned as ``<name>/v000001``, ``v000002``, ...

    Publishing writes a new version followed by a completion marker, and reads use the latest
    complete version. As a result, an interrupted job leaves the previous version intact, reruns
    create no duplicates, and a table can be overwritten by a DataFrame derived from it. Old
    versions are never deleted here; cleanup is left to the storage retention policy.

    If no path is given, a new directory is created under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        path = path or f"{resolve_checkpoint_dir(spark)}/moodmill-{uuid.uuid4().hex}"
        self.folder = Folder(spark, str(path).rstrip("/"))

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a new version of the named table and return a DataFrame that reads it.

        CSV output includes a header and serializes arrays, maps and structs as JSON.
        """
        if file_format == "csv":
            nested_columns = [
                f.name for f in df.schema if not isinstance(f.dataType, AtomicType)
            ]
            df = df.withColumns(
                {column: to_json(quote_identifier(column)) for column in nested_columns}
            )
        metadata = {"format": file_format, "schema": df.schema.jsonValue()}
        with self.new_version(name) as version:
            df.write.save(
                version.path, file_format, **FORMAT_OPTIONS.get(file_format, {})
            )
            version.write_text(DESCRIPTION_FILE, json.dumps(metadata))
        return self._load(version, metadata)

    def publish_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Publish independent tables concurrently and return the published tables by name."""
        write_tasks = [
            partial(self.publish, *item, file_format) for item in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def read(self, name: str) -> DataFrame:
        """Read the named table with the schema it was published with."""
        version = self.require(name)
        return self._load(version, json.loads(version.read_text(DESCRIPTION_FILE)))

    def require(self, name: str) -> Folder:
        """Return the latest complete version's directory, or raise ``FileNotFoundError``."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(
                f"{name} has not been published in {self.folder.path}."
            )
        return version

    def current(self, name: str) -> Folder | None:
        """Return the latest complete version's directory, or ``None`` if there is none."""
        versions = (
            self.folder / name / entry for entry in reversed(self._versions(name))
        )
        return next(
            (version for version in versions if version.holds(COMPLETE_MARKER)), None
        )

    @contextmanager
    def new_version(self, name: str) -> Iterator[Folder]:
        """Yield a new version directory and commit it as current if the block succeeds."""
        version_number = (
            max((int(entry[1:]) for entry in self._versions(name)), default=0) + 1
        )
        version = self.folder / name / f"v{version_number:06d}"
        yield version
        version.write_text(COMPLETE_MARKER, "")
        log.info("Published %s at %s", name, version.path)

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in (self.folder / name).entries()
            if re.fullmatch(r"v\d+", entry)
        ]

    def _load(self, version: Folder, metadata: dict) -> DataFrame:
        file_format = metadata["format"]
        schema = StructType.fromJson(metadata["schema"])
        options = FORMAT_OPTIONS.get(file_format, {}) | READ_OPTIONS.get(
            file_format, {}
        )
        return self.spark.read.load(version.path, file_format, schema, **options)
