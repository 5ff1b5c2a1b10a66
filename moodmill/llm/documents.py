"""The document table schema shared by all text operators.

The table has an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicate rows
are allowed. Each row is one document. Additional columns may have any name: operators that
return documents pass them through unchanged, and all other operators drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, when, xxhash64

from moodmill.operators.staging import repartition_if_small

# Rows with the same key have the same text, so a result computed for one applies to all.
DOC_KEY_COLUMNS = ["owner", "check"]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning small inputs to use all cores."""
    return repartition_if_small(docs.select(col("doc_id").cast("bigint"), "text"))


def wrap_with_join_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a non-null join key."""
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("owner"),
        xxhash64("text").alias("check"),
        struct("*").alias("row"),
    )


def unwrap_with_text(wrapped: DataFrame, new_text: Column) -> DataFrame:
    """Undo ``wrap_with_join_key``, replacing the text wherever ``new_text`` is not null.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    changed = col("new_text") != col("row.text")
    updates = {"text": col("new_text"), "n_chars": length("new_text")}

    def build_column(name: str, dtype) -> Column:
        old = col("row")[name]
        return (
            when(changed, updates[name].cast(dtype)).otherwise(old)
            if name in updates
            else old
        )

    columns = [
        build_column(f.name, f.dataType).alias(f.name)
        for f in wrapped.schema["row"].dataType
    ]
    return wrapped.select("row", new_text.alias("new_text")).select(*columns)
