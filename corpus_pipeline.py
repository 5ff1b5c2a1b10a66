"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is written as Parquet to shared storage and read back as the next stage's ``docs``, so
losing an executor recomputes at most one stage. All stages except the last preserve their input
columns, regardless of column names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.llm import personal_data, repeats, simhash, toxicity
from moodmill.llm.reports import build_packing_plan, read_corpus_table
from moodmill.llm.tasks import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    model = toxicity.train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (smallest id) per near-duplicate group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def remove_duplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings and drop fully duplicated documents. Null texts are kept."""
    return repeats.remove_repeats(docs)


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null texts remain null."""
    tagger = personal_data.train_tagger(personal_data.label_by_rules(docs))
    return personal_data.mask_personal_data(docs, tagger)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a sequence. A null or empty text contributes only its end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_duplicate_substrings),
    ("pii", mask_pii),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
