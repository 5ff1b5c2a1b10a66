"""Initial load of a study's data directory from CSV files on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.sql import quote_identifier
from moodmill.sources.csv_uploads import field_value_sql
from moodmill.sources.schemas import TABLE_SCHEMAS
from moodmill.sources.tables import read_csv, read_table, table_path

# Defaults for non-nullable columns that are absent from the input files.
DEFAULT_COLUMN_EXPRESSIONS = {
    "response_id": "monotonically_increasing_id()",
    "post_id": "monotonically_increasing_id()",
    "received_at": "_metadata.file_modification_time",
}


def import_csv(
    spark: SparkSession, csv_path: str, data_dir: str, name: str
) -> DataFrame:
    """Create and return a study table from CSV files that share a header.

    Dots in headers become underscores, and ``time`` maps to ``answer_time``. Missing columns and
    values that fail to cast become null. If the ID column is absent, IDs are generated in file
    order. Fails if the table already exists.
    """
    raw_df = read_csv(spark, csv_path)
    source_exprs = DEFAULT_COLUMN_EXPRESSIONS | {
        (
            "answer_time" if header == "time" else header.replace(".", "_")
        ): field_value_sql(quote_identifier(header))
        for header in raw_df.columns
    }
    select_exprs = []
    for column, sql_type in TABLE_SCHEMAS[name].items():
        value_sql = source_exprs.get(column, "NULL")
        if sql_type in ("int", "bigint"):
            # Exports format integers as floats (e.g. 2.0) when the column has missing values.
            value_sql = f"regexp_replace({value_sql}, '[.]0*$', '')"
        select_exprs.append(
            f"try_cast({value_sql} AS {sql_type}) AS {quote_identifier(column)}"
        )
    raw_df.selectExpr(*select_exprs).write.parquet(table_path(data_dir, name))
    return read_table(spark, data_dir, name)
