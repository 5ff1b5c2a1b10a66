"""Reports that run each corpus operator on a full table, replacing large outputs with digests.

Every report takes ``(spark, data_dir)``. The data directory contains the ``documents``,
``labels`` and ``embeddings`` Parquet tables; ``TOKENIZER_DIR`` sets the tokenizer directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, lpad

from moodmill.llm import (
    language_model,
    packing,
    personal_data,
    posting_lists,
    repeats,
    secrets,
    simhash,
    stable_hashing,
    toxicity,
)
from moodmill.llm.bpe import BytePairCodec
from moodmill.llm.chunks import get_tokenizer_path
from moodmill.llm.spans import Rule
from moodmill.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def report_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten nearest neighbors of each vector whose ID is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return posting_lists.find_nearest_neighbors(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of passwords and keys in each document, with counts by kind."""
    spans_df = secrets.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _summarise_spans(spans_df, secrets.RULES)


def report_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path(WORD_TOKENIZER))
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of PII in each document, with counts by kind."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagger = personal_data.train_tagger(personal_data.label_by_rules(docs))
    return _summarise_spans(personal_data.find_pii(docs, tagger), personal_data.RULES)


def report_near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def report_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, with 25% of the labels held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_hash_bucket(modulus=4, remainder=2)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, train_labels))
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def report_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability under a trigram model, with 10% of documents held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = language_model.train_and_score(
        docs, ~_in_hash_bucket(modulus=10, remainder=0)
    )
    metric_columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scores.selectExpr("doc_id", "NOT trains AS held_out", *metric_columns)


def report_duplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of duplicated bytes and a digest of the remaining text."""
    ranges_df = repeats.find_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = (
        "aggregate(removed, 0L, (total, range) -> total + range.end - range.start)"
    )
    return ranges_df.selectExpr(
        "doc_id",
        f"length(kept) + {n_removed} AS n_bytes",
        f"{n_removed} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def report_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece a position in a sequence, shuffling a checksum instead of its token IDs."""
    pieces = packing.tokenize_and_split(docs, get_tokenizer_path(BYTE_TOKENIZER))
    piece_metadata = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_pieces(piece_metadata)


def report_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's group and its number of near duplicates with the same label."""
    return stable_hashing.group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def _in_hash_bucket(modulus: int, remainder: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` falls in the given bucket; false for a null ID."""
    return expr(f"crc32(string(doc_id)) % {modulus} <=> {remainder}")


def _summarise_spans(spans_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, s -> s.base AND s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in rules
        if rule.base
    )
    base_digest = (
        f"sha2({format_spans_sql('filter(spans, s -> s.base)')}, 256) AS base_sha256"
    )
    return spans_df.selectExpr(
        "doc_id", *count_exprs, base_digest, f"{format_spans_sql('spans')} AS spans"
    )
