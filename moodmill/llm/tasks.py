"""Helpers for running NumPy code in Spark tasks, materializing results and handling skewed joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from moodmill.llm.arrays import slice_by_weight
from moodmill.operators.skew import HOT_GROUP_ROWS, MAX_HOT_GROUPS
from moodmill.operators.staging import create_scratch_folder
from moodmill.session import override_settings, ship_library
from moodmill.sources.folders import Folder

# Maximum bytes of text a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 2 * 2**20

# Upstream shuffle files are never read again once a result is staged, so they can be cleaned up.
STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}
# A single row can be several megabytes, so check the row group size from the first row onward.
STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

Batches = Iterator[pa.RecordBatch]


def to_utf8_bytes(text: str | Column) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing malformed bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: str | Column
) -> Column:
    """Apply ``func`` to size-bounded slices of UTF-8 texts as an Arrow UDF of ``return_type``."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_weight(
                np.asarray(pc.binary_length(texts)), SLICE_BYTES
            ):
                yield func(texts[chunk]).cast(arrow_type)

    return arrow_udf(apply, return_type)(to_utf8_bytes(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def slice_text_batches(
    batches: Batches, text_col: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches to hold at most ``max_bytes`` of text each, or a single longer text."""
    for batch in batches:
        for chunk in slice_by_weight(
            np.asarray(pc.binary_length(batch[text_col])), max_bytes
        ):
            yield batch[chunk]


def materialize(
    df: DataFrame, folder: Folder | None = None, name: str | None = None
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    path = ((folder or create_scratch_folder(spark)) / (name or uuid.uuid4().hex)).path
    with override_settings(spark, STAGING_SETTINGS):
        df.write.options(**STAGING_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_skewed_groups(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: list[str],
    size_col: str,
    how: str = "inner",
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Join ``df`` to ``groups_df``, which has one row per group with its row count in ``size_col``.

    Up to ``MAX_HOT_GROUPS`` hot groups use a broadcast join, so their rows are not shuffled.
    The rest, each at most ``1 / MAX_HOT_GROUPS`` of the table, use a shuffle join.
    ``groups_df`` is read several times, so it should be materialized.
    """
    hot_df = groups_df.where(col(size_col) > hot_rows)
    if not hot_df.count():
        return df.join(groups_df, join_keys, how)
    hot_df = broadcast(
        materialize(hot_df.orderBy(desc(size_col), *join_keys).limit(MAX_HOT_GROUPS))
    )
    non_skewed_df = df.join(hot_df, join_keys, "left_anti").join(
        groups_df, join_keys, how
    )
    return non_skewed_df.unionByName(df.join(hot_df, join_keys))


def _to_record_batches(results: Iterable[Sequence], schema: pa.Schema) -> Batches:
    for columns in results:
        yield from pa.table(list(columns), schema.names).cast(schema).to_batches()
