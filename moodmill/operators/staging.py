"""Helpers for checkpointing, repartitioning, collecting and inlining intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.functions.sql import quote_identifier
from moodmill.session import resolve_checkpoint_dir
from moodmill.sources.folders import ScratchFolder

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    resolve_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that later reads benefit from column pruning.

    Suited to wide rows such as texts. The files are removed when the application ends.
    """
    folder = create_scratch_folder(df.sparkSession) / "rows"
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a folder for intermediate results on storage shared by all executors."""
    return ScratchFolder(spark, resolve_checkpoint_dir(spark))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive row-wise work.

    An input with more partitions than cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def collect_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> pa.Table | None:
    """Collect ``df`` if it fits within ``max_rows`` and ``BROADCAST_BYTES``, else return ``None``.

    The size is estimated on an executor first. If it exceeds the byte limit, the values are
    replaced with nulls before they are sent to the driver.
    """
    size_expr = "sum(octet_length(string(struct(*)))) OVER ()"
    flagged_df = df.limit(max_rows + 1).selectExpr(
        "*", f"{size_expr} <= {BROADCAST_BYTES} AS _light"
    )
    masked_columns = (
        f"if(_light, {name}, NULL) AS {name}"
        for name in map(quote_identifier, df.columns)
    )
    table = flagged_df.selectExpr("_light", *masked_columns).toArrow()
    is_small = len(table) <= max_rows and all(table["_light"][:1].to_pylist())
    return table.drop_columns("_light") if is_small else None


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
