"""Profile uploaded CSV files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from moodmill.functions.fields import VALUE_KINDS, infer_value_kind
from moodmill.functions.sql import sql_literal_list
from moodmill.operators.staging import repartition_if_small
from moodmill.sources.csv_uploads import (
    field_counts,
    field_value_sql,
    parse_files,
    explode_records,
)
from moodmill.sources.tables import read_table

# Case-sensitive header prefixes that identify questionnaire score columns.
SCORE_PREFIXES = ("phq", "Q")


def read_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the survey and post upload tables, adding a ``source`` column."""
    check_ins = read_table(spark, data_dir, "survey_exports").selectExpr(
        "'survey' AS source", "*"
    )
    posts = read_table(spark, data_dir, "post_exports").selectExpr(
        "'posts' AS source", "*"
    )
    return check_ins.unionByName(posts)


def export_encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's encoding, column count, and records with too few or too many fields."""
    return (
        parse_files(repartition_if_small(read_all_uploads(spark, data_dir), "file_id"))
        .withColumns({"header_fields": size("header"), "widths": field_counts()})
        .selectExpr(
            *("source", "file_id", "encoding", "has_bom", "header_fields"),
            "bigint(size(widths)) AS n_records",
            "bigint(size(filter(widths, width -> width < header_fields))) AS short_records",
            "bigint(size(filter(widths, width -> width > header_fields))) AS long_records",
        )
    )


def export_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns across all files, with coverage, missing-value counts and inferred type.

    For duplicate header names, only the first is used. Records with too many fields are excluded.
    """
    unique_names_sql = "transform(header, (name, i) -> if(array_position(header, name) = i + 1, name, NULL))"
    has_prefix_sql = " OR ".join(
        f"startswith(column_name, '{prefix}')" for prefix in SCORE_PREFIXES
    )
    return (
        explode_records(
            parse_files(read_all_uploads(spark, data_dir)),
            "source",
            f"{unique_names_sql} AS names",
        )
        .filter("NOT overlong")
        .selectExpr("*", "inline(arrays_zip(names, fields)) AS (column_name, text)")
        .filter("column_name IS NOT NULL")
        .selectExpr("*", f"if(record_no > 0, {field_value_sql('text')}, NULL) AS value")
        .withColumn("kind", infer_value_kind("value"))
        .groupBy("source", "column_name")
        .agg(
            expr("count_if(record_no = 0) AS n_files"),
            expr("count_if(record_no > 0) AS n_values"),
            expr("count_if(record_no > 0 AND value IS NULL) AS n_missing"),
            expr(f"array({sql_literal_list(VALUE_KINDS)})[max(kind)] AS inferred_type"),
        )
        .selectExpr("*", f"{has_prefix_sql} AS has_score_prefix")
    )
