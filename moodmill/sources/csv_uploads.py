"""Parse CSV files with differing headers and encodings, stored one file per row.

Spark's CSV source assumes one header and one encoding for all files. This module instead splits
each file's bytes with built-in expressions, so any number of files can be parsed in parallel.

Records end at LF or CRLF outside quoted fields, and empty lines are skipped. A field that
starts with a double quote keeps commas and line breaks until the closing quote or the end of
the file, and a quote inside it is escaped by doubling. No other characters are special.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodmill.functions.fields import parse_values
from moodmill.functions.sql import (
    added,
    sql_literal,
    sql_literal_list,
    quote_identifier,
)
from moodmill.operators.staging import repartition_if_small

# Field values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers never backtrack, so fields of any length match in linear time.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf'([^"\r\n]*+|{_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)'
_QUOTED_FIELD = f'(?s)"({_QUOTED_CONTENT})"?+(.*)'


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under a directory as uploads; ``file_id`` is a hash of the path."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "path AS file_name",
        "cast(modificationTime AS timestamp_ntz) AS uploaded_at",
        "content",
    )


def parse_files(uploads: DataFrame) -> DataFrame:
    """Replace ``content`` with ``encoding``, ``has_bom``, ``records`` and ``header``.

    A file is decoded as UTF-8 if valid, otherwise as ISO-8859-1. ``records`` holds the raw text
    of every record, starting with the header row; ``header`` holds the parsed column names.
    """
    with_encoding = uploads.selectExpr(
        "*", "is_valid_utf8(string(content)) AS _utf8"
    ).selectExpr(
        "*",
        "if(_utf8, 'UTF-8', 'ISO-8859-1') AS encoding",
        "_utf8 AND substring(content, 1, 3) = X'EFBBBF' AS has_bom",
    )
    text_sql = """CASE WHEN has_bom THEN string(substring(content, 4))
                   WHEN _utf8 THEN string(content)
                   ELSE decode(content, 'ISO-8859-1') END"""
    records_sql = (
        f"array_remove(regexp_extract_all({text_sql}, {sql_literal(_RECORD)}, 1), '')"
    )
    return (
        with_encoding.selectExpr("*", f"{records_sql} AS records")
        .selectExpr(
            "*",
            f"if(size(records) = 0, array(), {_unquoted_fields_sql('records[0]')}) AS header",
        )
        .drop("content", "_utf8")
    )


def field_counts() -> Column:
    """Return the field count of each data record in a ``parse_files`` row."""
    data_records_sql = "slice(records, 2, size(records))"
    return expr(
        f"transform({data_records_sql}, record -> size({_raw_fields_sql('record')}))"
    )


def explode_records(files: DataFrame, *columns: str) -> DataFrame:
    """Explode ``parse_files`` output to one row per record, with the per-file SQL ``columns``.

    Adds ``record_no`` (0 for the header), the raw ``record``, its ``fields``, and ``overlong``,
    which flags records with more fields than the header. Small inputs are repartitioned by
    record rather than by file to avoid skew from a single large file.
    """
    # Predicate pushdown below the split would evaluate it twice. The generators block pushdown,
    # and a non-nullable field count keeps Spark from inferring a filter of its own.
    per_file = files.selectExpr(
        *columns, "coalesce(size(header), 0) AS _header_fields", "records"
    )
    records = per_file.selectExpr(
        "*", "posexplode_outer(records) AS (record_no, record)"
    )
    return (
        repartition_if_small(
            records.filter("record IS NOT NULL").drop("records"), "record_no", "record"
        )
        .selectExpr("*", f"explode(array({_unquoted_fields_sql('record')})) AS fields")
        .withColumns(
            {
                "record_no": expr("bigint(record_no)"),
                "overlong": expr("size(fields) > _header_fields"),
            }
        )
        .drop("_header_fields")
    )


def field_value_sql(field_sql: str) -> str:
    """Build SQL that returns a field's text, or null if it is a missing-value marker."""
    return (
        f"if({field_sql} IN ({sql_literal_list(MISSING_MARKERS)}), NULL, {field_sql})"
    )


def read_records(
    files: DataFrame, schema: Mapping[str, str], *columns: str
) -> DataFrame:
    """Return the data records from ``parse_files`` with one typed column per ``schema`` entry.

    Each column is read from the first matching header field. It is null if the header lacks
    it, the record is too short, or the field is a missing-value marker or fails to cast;
    ``bad_fields`` counts the cast failures. ``positions`` holds each column's 1-based header
    index (0 if absent) and ``texts`` its string value, both in schema order.
    """
    positions_sql = f"transform(array({sql_literal_list(schema)}), name -> int(array_position(header, name)))"
    texts_sql = "transform(positions, position -> get(fields, position - 1))"
    records = (
        explode_records(files, *columns, f"{positions_sql} AS positions")
        .filter("record_no > 0")
        .selectExpr(
            "*", f"transform({texts_sql}, text -> {field_value_sql('text')}) AS texts"
        )
    )

    # Parse all fields of the same type in one expression to keep the query plan small.
    columns_by_type: dict[str, list[str]] = {}
    for name, sql_type in schema.items():
        columns_by_type.setdefault(sql_type, []).append(name)
    column_index = {name: i for i, name in enumerate(schema)}
    parsed = records.selectExpr(
        "*",
        *(
            f"array({', '.join(f'texts[{column_index[name]}]' for name in names)}) AS _{sql_type}"
            for sql_type, names in columns_by_type.items()
        ),
    ).withColumns(
        {
            f"_{type_name}": parse_values(f"_{type_name}", type_name)
            for type_name in columns_by_type
        }
    )
    parsed_count_sql = added(
        f"size(array_compact(_{sql_type}))" for sql_type in columns_by_type
    )
    return parsed.selectExpr(
        *records.columns,
        *(
            f"_{sql_type}[{columns_by_type[sql_type].index(name)}] AS {quote_identifier(name)}"
            for name, sql_type in schema.items()
        ),
        f"size(array_compact(texts)) - {parsed_count_sql} AS bad_fields",
    )


def _raw_fields_sql(record_sql: str) -> str:
    regex_split_sql = f"regexp_extract_all(concat(',', {record_sql}), {sql_literal(f',({_FIELD})')}, 1)"
    return f"""if(contains({record_sql}, '"'), {regex_split_sql}, split({record_sql}, ','))"""


def _unquoted_fields_sql(record_sql: str) -> str:
    content_sql, suffix_sql = (
        f"regexp_extract(field, {sql_literal(_QUOTED_FIELD)}, {group})"
        for group in (1, 2)
    )
    unquoted_sql = f"""concat(replace({content_sql}, '""', '"'), {suffix_sql})"""
    return f"""transform({_raw_fields_sql(record_sql)},
                         field -> if(startswith(field, '"'), {unquoted_sql}, field))"""
