"""Readers for the study's Parquet tables and for plain CSV files."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.schemas import TABLE_SCHEMAS, to_ddl

log = logging.getLogger(__name__)

# Standard CSV: quoted fields may span lines, and embedded quotes are escaped by doubling.
CSV_DIALECT = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a study table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_available_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the named tables, skipping missing ones with a warning."""
    tables = {}
    for name in names:
        try:
            tables[name] = read_table(spark, data_dir, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("Source %s is missing from %s", name, data_dir)
    return tables


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a study table as a streaming file source.

    Pass only the required ``columns``: Spark cannot prune columns through ``foreachBatch``.
    """
    fields = {
        column: TABLE_SCHEMAS[name][column] for column in columns or TABLE_SCHEMAS[name]
    }
    # A file stream requires a directory or a glob; a glob also matches a single-file table.
    escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", table_path(data_dir, name))
    glob_pattern = f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    reader = spark.readStream.schema(to_ddl(fields))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob_pattern)


def detect_encoding(spark: SparkSession, path: str) -> str:
    """Return ``UTF-8`` if every line under the path is valid UTF-8, otherwise ``ISO-8859-1``."""
    invalid_lines = spark.read.text(path).filter("NOT is_valid_utf8(value)")
    return "UTF-8" if invalid_lines.isEmpty() else "ISO-8859-1"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Read CSV files that share one header and one encoding.

    Without a schema, all columns are strings. Without an encoding, an extra scan detects it.
    Use ``moodmill.sources.csv_uploads`` for files with differing headers or encodings.
    """
    encoding = encoding or detect_encoding(spark, path)
    return spark.read.options(**CSV_DIALECT).csv(path, schema=schema, encoding=encoding)
