"""Ingest uploaded CSV files into typed tables.

A record with more fields than its header cannot be mapped to columns, so it is quarantined
verbatim with its source file and record number. A shorter record is padded with nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodmill.operators.staging import materialize
from moodmill.sources.csv_uploads import read_records, parse_files
from moodmill.sources.schemas import CHECK_IN_FIELDS, DAILY_QUESTIONS, POST_FIELDS
from moodmill.sources.tables import read_table
from moodmill.sources.workspace import Workspace

NUMERIC_INPUTS = ("age", "happiness_score", "phq_day", *DAILY_QUESTIONS)


def parse_check_in_records(
    uploads: DataFrame, schema: Mapping[str, str] = CHECK_IN_FIELDS
) -> DataFrame:
    """Parse check-in files into typed records, normalising headers (``phq.day`` to ``phq_day``)."""
    header_sql = "transform(header, name -> if(name = 'time', 'answer_time', replace(name, '.', '_')))"
    files = parse_files(uploads).withColumn("header", expr(header_sql))
    return read_records(files, schema, "file_id", "file_name")


def parse_post_records(uploads: DataFrame) -> DataFrame:
    """Parse post files into records, preserving the text verbatim."""
    return read_records(
        parse_files(uploads), POST_FIELDS, "file_id", "file_name", "encoding"
    )


def select_quarantined_records(records: DataFrame) -> DataFrame:
    """Return the source location and raw text of records with too many fields."""
    return records.filter("overlong").select(
        "file_id", "file_name", "record_no", "record"
    )


def stage_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize ``columns`` and the quarantine metadata so files are parsed only once."""
    metadata_exprs = (
        "file_id",
        "file_name",
        "record_no",
        "overlong",
        "if(overlong, record, NULL) AS record",
    )
    return materialize(records.selectExpr(*metadata_exprs, *columns))


def load_records(
    records: DataFrame, columns: Sequence[str], name: str, workspace: Workspace
) -> DataFrame:
    """Replace the target table and its quarantine table, and return the target table."""
    records = stage_records(records, columns)
    tables = {
        name: records.filter("NOT overlong").select("file_id", "record_no", *columns),
        f"{name}_quarantine": select_quarantined_records(records),
    }
    return workspace.publish_all(tables)[name]


def survey_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all questionnaire uploads into ``uploaded_responses``; columns may vary by file.

    A value that cannot be cast to its declared type becomes null and counts in ``bad_fields``.
    """
    records = parse_check_in_records(read_table(spark, data_dir, "survey_exports"))
    columns = [*CHECK_IN_FIELDS, "bad_fields"]
    return load_records(
        records, columns, "uploaded_responses", Workspace(spark, output_dir)
    )


def posts_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all post uploads into ``uploaded_posts``, detecting the encoding per file."""
    records = parse_post_records(read_table(spark, data_dir, "post_exports"))
    columns = ["encoding", *POST_FIELDS]
    return load_records(
        records, columns, "uploaded_posts", Workspace(spark, output_dir)
    )


def export_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numeric feature array for each uploaded check-in, filling nulls with 0.

    Filled values are counted by cause: the column is absent from the file, the value is
    missing, or the value is not a valid number.
    """
    schema = {name: CHECK_IN_FIELDS[name] for name in NUMERIC_INPUTS}
    features_sql = ", ".join(f"coalesce(double({name}), 0D)" for name in schema)
    absent_count_sql = "size(filter(positions, position -> position = 0))"
    return (
        parse_check_in_records(read_table(spark, data_dir, "survey_exports"), schema)
        .filter("NOT overlong")
        .selectExpr(
            "file_id",
            "record_no",
            f"array({features_sql}) AS features",
            f"{absent_count_sql} AS n_absent",
            f"size(texts) - size(array_compact(texts)) - {absent_count_sql} AS n_missing",
            "bad_fields AS n_unreadable",
        )
    )
