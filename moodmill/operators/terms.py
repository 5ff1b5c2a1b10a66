"""Term counting and TF-IDF weighting.

A document is a row with a non-null ``terms`` array or a ``text`` column. The terms of a text are
its lowercased, space-separated words and, optionally, its space-joined bigrams. Words are
dictionary-encoded per batch to avoid building a string for every bigram occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from moodmill.functions.text import lowercase_text
from moodmill.operators.batches import find_runs, gather
from moodmill.session import ship_library

SKETCH_SLOTS = 20_000
SKETCH_MERGE_PARTITIONS = 256

# Maximum bytes of text tokenized per chunk, and the bit width of a text's index within its chunk.
PORTION_BYTES = 4 * 2**20
TEXT_BITS = 14

VECTOR_FIELDS = {
    "indices": "array<int>",
    "term_counts": "array<int>",
    "weights": "array<double>",
}


def term_counts(
    documents: DataFrame, terms: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``occurrences`` and document frequency (``n_documents``) per group and ``term``.

    Counting each document's distinct terms alongside its full term list needs only one
    map-side aggregation and avoids shuffling a row per document and term.
    """
    return (
        documents.selectExpr(*keys, terms, f"array_distinct({terms}) AS _distinct")
        .selectExpr(
            *keys, f"posexplode(array({terms}, _distinct)) AS (_is_distinct, _terms)"
        )
        .selectExpr(*keys, "_is_distinct", "explode(_terms) AS term")
        .groupBy(*keys, "term")
        .agg(
            expr("sum(1 - _is_distinct) AS occurrences"),
            expr("sum(_is_distinct) AS n_documents"),
        )
    )


def text_term_counts(documents: DataFrame, text: str, pairs: bool) -> DataFrame:
    """Compute ``term_counts`` for the words of a text column, plus bigrams if ``pairs`` is set."""
    ship_library(documents.sparkSession)
    schema = "term string, occurrences bigint, n_documents bigint"
    return (
        documents.select(lowercase_text(text).alias("text"))
        .mapInArrow(partial(_count_terms, pairs), schema)
        .groupBy("term")
        .agg(
            expr("sum(occurrences) AS occurrences"),
            expr("sum(n_documents) AS n_documents"),
        )
    )


def frequent_terms(
    documents: DataFrame, terms: str, key: str, min_share: float
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of their group's total (``all_terms``).

    Only fixed-size sketches are shuffled, and they are merged in two stages. The error in
    ``occurrences`` is at most 0.011% of the group's total, so for ``min_share >= 0.001`` no
    frequent term is missed and none below 60% of ``min_share`` is reported.
    """
    share_threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    return (
        documents.selectExpr(key, f"explode_outer({terms}) AS term")
        .filter("term IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() % {SKETCH_MERGE_PARTITIONS} AS _merger")
        .groupBy(key, "_merger")
        .agg(
            expr("count(*) AS all_terms"),
            expr(f"approx_top_k_accumulate(term, {SKETCH_SLOTS}) AS sketch"),
        )
        .groupBy(key)
        .agg(
            expr("sum(all_terms) AS all_terms"),
            expr(f"approx_top_k_combine(sketch, {SKETCH_SLOTS}) AS sketch"),
        )
        .selectExpr(key, f"inline(approx_top_k_estimate(sketch, {top_k}))", "all_terms")
        .filter(f"count >= {share_threshold}D * all_terms")
        .withColumnsRenamed({"item": "term", "count": "occurrences"})
    )


def build_vocabulary(
    documents: DataFrame, text: str, size: int, pairs: bool = True
) -> DataFrame:
    """Return the ``size`` most frequent terms, ties broken by term, indexed in code-point order.

    The inverse document frequency is smoothed: ``ln((1 + n) / (1 + doc_count)) + 1``.
    MLlib's estimators break ties arbitrarily and omit the final ``+ 1``.
    """
    counts_df = text_term_counts(documents, text, pairs)
    top_terms_df = counts_df.orderBy(desc("occurrences"), "term").limit(size)
    return top_terms_df.selectExpr(
        "term",
        "row_number() OVER (ORDER BY term) - 1 AS term_index",
        "occurrences AS corpus_count",
        "n_documents AS doc_count",
        f"ln({1 + documents.count()} / (1 + n_documents)) + 1 AS idf",
    )


@dataclass(frozen=True)
class Vocabulary:
    """The ordered terms from ``build_vocabulary`` and their inverse document frequencies."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls, documents: DataFrame, text: str, size: int, pairs: bool = True
    ) -> Vocabulary:
        vocab_table = (
            build_vocabulary(documents, text, size, pairs)
            .toArrow()
            .sort_by("term_index")
        )
        return cls(vocab_table["term"].to_pylist(), vocab_table["idf"].to_pylist())

    def weigh(self, documents: DataFrame, text: str, first_index: int = 0) -> DataFrame:
        """Add each document's L2-normalized TF-IDF vector, without a shuffle.

        ``indices`` holds the document's sorted vocabulary indices, offset by ``first_index``;
        ``term_counts`` and ``weights`` are aligned with it. All three are empty if no term matches.
        """
        ship_library(documents.sparkSession)

        @arrow_udf(", ".join(map(" ".join, VECTOR_FIELDS.items())))
        def vectorize(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._vectors(chunk, first_index) for chunk in _chunk_texts(texts)]
            )

        vectorized_df = documents.withColumn("_vector", vectorize(lowercase_text(text)))
        fields = {name: col("_vector")[name] for name in VECTOR_FIELDS}
        return vectorized_df.withColumns(fields).drop("_vector")

    def _vectors(self, texts: pa.Array, first_index: int) -> pa.StructArray:
        (vocab_words, term_codes), (doc_ids, words) = self._coded, _words(texts)
        doc_ids, codes = _append_bigrams(
            doc_ids, _lookup_indices(vocab_words, words), len(vocab_words) + 1
        )
        term_ids = _lookup_indices(term_codes, codes)
        packed_keys = np.sort(
            (doc_ids << 32 | term_ids)[np.flatnonzero(term_ids < len(self.terms))]
        )
        starts, counts = find_runs(packed_keys)
        packed_keys = gather(packed_keys, starts)
        doc_ids = packed_keys >> 32
        indices = packed_keys.astype(np.int32)
        tfidf = counts * gather(np.array(self.idf), indices)
        norms = np.sqrt(np.bincount(doc_ids, tfidf * tfidf))
        offsets = doc_ids.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
        fields = (
            indices + first_index,
            counts.astype(np.int32),
            tfidf / gather(norms, doc_ids),
        )
        list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
        return pa.StructArray.from_arrays(list_arrays, list(VECTOR_FIELDS))

    @cached_property
    def _coded(self) -> tuple[pa.Array, pa.Array]:
        """The distinct words and each term's code. Out-of-vocabulary words share one extra ID."""
        split_terms = [term.split(" ") for term in self.terms]
        words = sorted({word for term_words in split_terms for word in term_words})
        word_to_id = dict(zip(words, range(len(words))))
        n_words = len(words) + 1
        codes = [
            (
                _encode_bigram(word_to_id[first], word_to_id[rest[0]], n_words)
                if rest
                else word_to_id[first]
            )
            for first, *rest in split_terms
        ]
        return pa.array(words, pa.string()), pa.array(codes, pa.int64())


def _count_terms(
    pairs: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (chunk for batch in batches for chunk in _chunk_texts(batch["text"])):
        doc_ids, words = _words(texts)
        encoded_words = words.dictionary_encode()
        unigrams = encoded_words.dictionary
        codes = np.asarray(encoded_words.indices, np.int64)
        if pairs:
            doc_ids, codes = _append_bigrams(doc_ids, codes, len(unigrams))
        packed_keys = np.sort(codes << TEXT_BITS | doc_ids)
        starts, occurrences = find_runs(packed_keys >> TEXT_BITS)
        n_documents = np.add.reduceat(
            np.diff(packed_keys, prepend=-1) != 0, starts, dtype=np.int64
        )
        first_ids, second_ids = np.divmod(
            packed_keys[starts[len(unigrams) :]] >> TEXT_BITS, len(unigrams)
        )
        bigrams = pc.binary_join_element_wise(
            unigrams.take(first_ids - 1), unigrams.take(second_ids), " "
        )
        columns = [pa.concat_arrays([unigrams, bigrams]), occurrences, n_documents]
        yield pa.record_batch(columns, ["term", "occurrences", "n_documents"])


def _chunk_texts(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield the texts in chunks of at most ``PORTION_BYTES``; a longer text gets its own chunk."""
    byte_offsets = np.append(0, np.cumsum(pc.binary_length(texts), dtype=np.int64))
    start = 0
    while start < len(texts):
        n_within_limit = (
            byte_offsets.searchsorted(byte_offsets[start] + PORTION_BYTES, "right")
            - 1
            - start
        )
        n_texts = int(np.clip(n_within_limit, 1, 2**TEXT_BITS))
        yield texts.slice(start, n_texts).cast(pa.string())
        start += n_texts


def _words(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Split texts on spaces and return parallel arrays of document indices and words, in order."""
    tokens = pc.split_pattern(texts, " ")
    doc_ids = pc.list_parent_indices(tokens)
    words = tokens.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return np.asarray(doc_ids.filter(is_word)), words.filter(is_word)


def _append_bigrams(
    doc_ids: np.ndarray, word_ids: np.ndarray, n_words: int
) -> tuple[np.ndarray, ...]:
    """Return the document indices and codes of all unigrams, followed by those of all bigrams."""
    is_same_doc = doc_ids[1:] == doc_ids[:-1]
    bigram_codes = _encode_bigram(word_ids[:-1], word_ids[1:], n_words)
    return np.append(doc_ids, doc_ids[1:][is_same_doc]), np.append(
        word_ids, bigram_codes[is_same_doc]
    )


def _encode_bigram(
    first_id: np.ndarray | int, second_id: np.ndarray | int, n_words: int
) -> np.ndarray | int:
    """Encode two word IDs as one integer. Codes below ``n_words`` are reserved for unigrams."""
    return (first_id + 1) * n_words + second_id


def _lookup_indices(value_set: pa.Array, values: pa.Array | np.ndarray) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is missing."""
    return np.asarray(
        pc.index_in(values, value_set).fill_null(len(value_set)), np.int64
    )
