"""Score texts with a smoothed trigram language model trained on the full corpus.

The model is not pruned, so it grows with the corpus. It is hash-partitioned into Elias-Fano tries
(``ngram_trie``) by the first two words of each trigram. The distinct trigrams of each text block
are shuffled to the tries, where each lookup returns three quantised values. With counts ``c``::

    P(z)       = (c(z) + 0.1) / (N + 0.1 * (V + 1))
    P(z | y)   = (c(yz) + m * P(z)) / (c(y) + m)           m = 1 + PRIOR * c(y) ** GROWTH
    P(z | x y) = (c(xyz) - DISCOUNT) / c(xy) + backoff(xy) * P(z | y)

``PRIOR`` and ``GROWTH`` stand for ``PRIOR_WEIGHT`` and ``PRIOR_EXPONENT``; ``m`` models how a
word's number of distinct successors grows with its count. Each distribution sums to one over the
``V`` known tokens and the unknown token. The end-of-text marker is a token, and also serves as
the context for a text's first word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodmill.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    flag_run_starts,
)
from moodmill.llm.ngram_trie import Trie, encode_levels, write_trie
from moodmill.llm.tasks import Batches, map_batches, materialize
from moodmill.llm.word_blocks import (
    WordCounts,
    build_vocabulary,
    encode_varints,
    get_document_field,
    split_into_blocks,
    decode_varints,
    apply_vocabulary,
)
from moodmill.operators.staging import create_scratch_folder
from moodmill.sources.folders import Folder

TOKENS_PER_TRIE = 2**19
SMOOTHING_COUNT = 0.1
PRIOR_WEIGHT = 4.0
PRIOR_EXPONENT = 0.8
DISCOUNT = 0.9

# Probabilities are quantised to one byte. This code means zero; lower codes are log-scale steps.
ZERO_PROBABILITY_CODE = 255
SCORES_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """A trigram model whose ``vocabulary`` and ``tries`` are in a folder shared by all executors."""

    folder: Folder
    counts: WordCounts
    n_tries: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model saved by ``train``."""
        folder = Folder(spark, path)
        word_counts = WordCounts.of(spark.read.parquet((folder / "vocabulary").path))
        return cls(
            folder, word_counts, spark.read.parquet((folder / "sizes").path).count()
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the columns of ``train_and_score`` except ``trains``."""
        spark = docs.sparkSession
        scratch = create_scratch_folder(docs.sparkSession)
        vocabulary = spark.read.parquet((self.folder / "vocabulary").path)
        blocks = materialize(split_into_blocks(docs, lit(False)), scratch)
        blocks = materialize(
            apply_vocabulary(blocks, vocabulary, self.counts.n_words, scratch)
        )
        scratch.discard()
        return self.score_blocks(blocks).drop("trains")

    def score_blocks(self, blocks: DataFrame) -> DataFrame:
        """Score blocks already encoded with this model's vocabulary ids."""
        counts_broadcast = blocks.sparkSession.sparkContext.broadcast(self.counts)
        n_tries = self.n_tries
        tries_uri = (self.folder / "tries").address()

        def look_up_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            trie = Trie.open(f"{tries_uri}/{key[0]}.arrow")
            return (_look_up_trigrams(trie, batch) for batch in batches)

        def score_group(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
            return _score_block(block, lookup_results, counts_broadcast.value, n_tries)

        lookup_requests = (
            _partition_trigrams(blocks, n_tries, training=False)
            .drop("counts")
            .groupBy("trie")
        )
        lookup_results = materialize(
            lookup_requests.applyInArrow(
                look_up_group, "block bigint, trie int, codes binary"
            )
        )
        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
        scores = cogrouped.applyInArrow(score_group, SCORES_SCHEMA)
        return scores.withColumn(
            "train_tokens", lit(self.counts.n_tokens).cast("bigint")
        )


def train(
    docs: DataFrame, path: str, tokens_per_trie: int = TOKENS_PER_TRIE
) -> NgramModel:
    """Train on all documents and save the model to a new folder."""
    return _fit(docs, lit(True), Folder(docs.sparkSession, path), tokens_per_trie)[0]


def train_and_score(
    docs: DataFrame, is_training: Column, tokens_per_trie: int = TOKENS_PER_TRIE
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Returns one row per document with ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, and the text's log10 probability under the unigram model
    (``base_score``) and the trigram model (``score``). A null or empty text has only its end
    token. Duplicate rows are counted and scored separately. With no training documents, every
    token is out of vocabulary and scores 0.
    """
    model, blocks = _fit(
        docs, is_training, create_scratch_folder(docs.sparkSession), tokens_per_trie
    )
    return model.score_blocks(blocks)


def _fit(
    docs: DataFrame, is_training: Column, folder: Folder, tokens_per_trie: int
) -> tuple[NgramModel, DataFrame]:
    spark = docs.sparkSession
    scratch = create_scratch_folder(docs.sparkSession)
    blocks = materialize(split_into_blocks(docs, is_training), scratch)
    vocabulary = materialize(build_vocabulary(blocks, scratch), folder, "vocabulary")
    word_counts = WordCounts.of(vocabulary)
    blocks = materialize(
        apply_vocabulary(blocks, vocabulary, word_counts.n_words, scratch)
    )
    scratch.discard()

    n_tries = word_counts.n_tokens // tokens_per_trie + 1
    counts_broadcast = spark.sparkContext.broadcast(word_counts)
    tries_uri = (folder / "tries").address()

    def build_trie(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        trigrams, trigram_counts = _merge_trigram_counts(batches)
        sections = encode_levels(trigrams) | _smooth_ngrams(
            trigrams, trigram_counts, counts_broadcast.value
        )
        write_trie(f"{tries_uri}/{key[0]}.arrow", sections)
        stats = key[0].as_py(), len(trigram_counts), sum(map(len, sections.values()))
        yield pa.record_batch(
            [[value] for value in stats], ["trie", "n_trigrams", "n_bytes"]
        )

    # Add a placeholder row per trie so that a file is written even for tries with no trigrams.
    placeholders = spark.range(n_tries).selectExpr(
        "int(id) AS trie", "X'' AS grams", "X'' AS counts"
    )
    trigram_rows = (
        _partition_trigrams(blocks, n_tries, training=True)
        .select(*placeholders.columns)
        .union(placeholders)
    )
    sizes = trigram_rows.groupBy("trie").applyInArrow(
        build_trie, "trie long, n_trigrams long, n_bytes long"
    )
    materialize(sizes, folder, "sizes")
    return NgramModel(folder, word_counts, n_tries), blocks


def _partition_trigrams(blocks: DataFrame, n_tries: int, training: bool) -> DataFrame:
    """Return a row per block and trie with its distinct trigrams and counts in deterministic order."""

    def partition_blocks(batches: Batches) -> Iterator[Sequence]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            lengths = get_document_field(block, "lengths")
            word_ids = decode_varints(block["ids"])
            trigrams = _extract_trigrams(decode_varints(block["tokens"]), lengths)
            if training:
                trigrams = trigrams.compress(
                    np.repeat(get_document_field(block, "trains"), lengths), axis=1
                )
            trie_ids = _hash_to_trie(word_ids.take(trigrams[:2]), n_tries)
            unique_idx, inverse_idx = _find_unique_rows(trie_ids, *trigrams)
            trigrams = word_ids.take(trigrams.take(unique_idx, axis=1)).T
            trie_ids = trie_ids[unique_idx]
            bounds = np.append(np.flatnonzero(flag_run_starts(trie_ids)), len(trie_ids))
            trigram_bytes, trigram_offsets = encode_varints(trigrams.ravel())
            count_bytes, count_offsets = encode_varints(np.bincount(inverse_idx))
            yield (
                np.full(len(bounds) - 1, block["block"][0].as_py()),
                trie_ids[bounds[:-1]],
                np.diff(bounds),
                to_binary_array(trigram_bytes, trigram_offsets[3 * bounds]),
                to_binary_array(count_bytes, count_offsets[bounds]),
            )

    return map_batches(
        blocks,
        partition_blocks,
        "block long, trie int, size int, grams binary, counts binary",
    )


def _extract_trigrams(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the (previous, current, next) trigram per token. An end token is its own successor."""
    trigrams = np.array([np.roll(tokens, 1), tokens, np.roll(tokens, -1)])
    end_idx = np.cumsum(lengths) - 1
    trigrams[2, end_idx] = tokens[end_idx]
    return trigrams


def _hash_to_trie(bigrams: np.ndarray, n_tries: int) -> np.ndarray:
    first, second = bigrams.view(np.uint64)
    hashes = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(
        0xC2B2AE3D27D4EB4F
    )
    return ((hashes >> 32) * np.uint64(n_tries) >> 32).view(np.int64)


def _find_unique_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in sorted row order, and the inverse indices."""

    def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        inverse_idx = np.empty(len(keys), np.int64)
        is_run_start = flag_run_starts(keys[order])
        inverse_idx[order] = np.cumsum(is_run_start) - 1
        return order[is_run_start], inverse_idx

    # Pack the columns into one composite key, factorizing it whenever it would overflow int64.
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = factorize(keys)[1]
        keys = keys * radix + column
    return factorize(keys)


def _unpack_trigrams(batch: pa.RecordBatch) -> np.ndarray:
    return np.ascontiguousarray(decode_varints(batch["grams"]).reshape(-1, 3).T)


def _merge_trigram_counts(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Merge batches incrementally into sorted distinct trigrams and their total counts."""
    trigrams = np.empty((3, 0), np.int64)
    counts = np.empty(0)
    for batch in batches:
        trigrams = np.hstack([trigrams, _unpack_trigrams(batch)])
        unique_idx, inverse_idx = _find_unique_rows(*trigrams)
        trigrams = trigrams.take(unique_idx, axis=1)
        counts = np.bincount(
            inverse_idx, np.append(counts, decode_varints(batch["counts"]))
        )
    return trigrams, counts


def _unigram_probabilities(
    unigram_counts: np.ndarray, word_counts: WordCounts
) -> np.ndarray:
    return (unigram_counts + SMOOTHING_COUNT) / (
        word_counts.n_tokens + SMOOTHING_COUNT * (word_counts.n_words + 1)
    )


def _bigram_probabilities(
    bigram_counts, context_counts: np.ndarray, unigram_probs: np.ndarray
) -> np.ndarray:
    prior = 1 + PRIOR_WEIGHT * context_counts**PRIOR_EXPONENT
    return (bigram_counts + prior * unigram_probs) / (context_counts + prior)


def _quantisation_step(word_counts: WordCounts) -> float:
    """Return the log10 step between codes, sized to cover the rarest event in the corpus."""
    return math.log10((word_counts.n_tokens + 1) / (1 - DISCOUNT)) / (
        ZERO_PROBABILITY_CODE - 1
    )


def _smooth_ngrams(
    trigrams: np.ndarray, trigram_counts: np.ndarray, word_counts: WordCounts
) -> dict[str, bytes]:
    """Compute a trie's quantised bigram and discounted trigram probabilities and backoff weights."""
    is_bigram_start = flag_run_starts(*trigrams[:2])
    bigram_idx = np.cumsum(is_bigram_start) - 1
    bigram_counts = np.bincount(bigram_idx, trigram_counts)
    n_successors = np.bincount(bigram_idx)
    context_counts = word_counts.of_ids(trigrams[0, is_bigram_start])
    unigram_probs = _unigram_probabilities(
        word_counts.of_ids(trigrams[1, is_bigram_start]), word_counts
    )
    values = {
        "pair_probability": _bigram_probabilities(
            bigram_counts, context_counts, unigram_probs
        ),
        "pair_backoff": DISCOUNT * n_successors / bigram_counts,
        "trigram_share": (trigram_counts - DISCOUNT) / bigram_counts[bigram_idx],
    }
    quantise = partial(_quantise, step=_quantisation_step(word_counts))
    return {name: quantise(probabilities) for name, probabilities in values.items()}


def _quantise(probabilities: np.ndarray, step: float) -> bytes:
    return (
        np.rint(-np.log10(probabilities) / step)
        .clip(0, ZERO_PROBABILITY_CODE - 1)
        .astype(np.uint8)
        .tobytes()
    )


def _look_up_trigrams(trie: Trie, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Look up three codes per trigram. Unseen bigrams get probability 0 and backoff weight 1."""
    trigrams = _unpack_trigrams(batch)
    unique_idx, inverse_idx = _find_unique_rows(*trigrams)
    _, bigram_nodes, trigram_nodes = trie.find(trigrams.take(unique_idx, axis=1))
    codes = np.full(
        (len(unique_idx), 3),
        [ZERO_PROBABILITY_CODE, 0, ZERO_PROBABILITY_CODE],
        np.uint8,
    )
    sources = (
        ("pair_probability", bigram_nodes),
        ("pair_backoff", bigram_nodes),
        ("trigram_share", trigram_nodes),
    )
    for column, (name, nodes) in zip(codes.T, sources):
        column[nodes >= 0] = trie.sections[name][nodes[nodes >= 0]]
    offsets = 3 * lengths_to_offsets(np.asarray(batch["size"]))
    packed_codes = to_binary_array(codes.take(inverse_idx, 0).ravel(), offsets)
    return batch.select(["block", "trie"]).append_column("codes", packed_codes)


def _score_block(
    block: pa.Table, lookup_results: pa.Table, word_counts: WordCounts, n_tries: int
) -> pa.Table:
    tokens = decode_varints(block["tokens"])
    lengths = get_document_field(block, "lengths")
    trigrams = _extract_trigrams(tokens, lengths)
    word_ids = decode_varints(block["ids"])
    inverse_idx = _find_unique_rows(
        _hash_to_trie(word_ids.take(trigrams[:2]), n_tries), *trigrams
    )[1]
    del trigrams
    codes = (
        flatten_to_bytes(lookup_results.sort_by("trie")["codes"])[0]
        .reshape(-1, 3)
        .take(inverse_idx, 0)
    )
    codebook = np.append(
        10 ** (-_quantisation_step(word_counts) * np.arange(ZERO_PROBABILITY_CODE)), 0
    )

    unigram_counts = word_counts.of_ids(word_ids).take(tokens)
    doc_starts = lengths_to_offsets(lengths)[:-1]
    unigram_probs = _unigram_probabilities(unigram_counts, word_counts)
    bigram_probs = _bigram_probabilities(0, np.roll(unigram_counts, 1), unigram_probs)
    bigram_probs = np.where(
        codes[:, 0] == ZERO_PROBABILITY_CODE, bigram_probs, codebook[codes[:, 0]]
    )
    # Shift by one: the trigram ending at a token was looked up at the previous token's position.
    backoff_codes = np.roll(codes[:, 1], 1)
    trigram_codes = np.roll(codes[:, 2], 1)
    trigram_probs = codebook[trigram_codes] + codebook[backoff_codes] * bigram_probs
    trigram_probs[doc_starts] = bigram_probs[doc_starts]
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "trains": pc.list_flatten(block["trains"]),
            "n_tokens": lengths.astype(np.int64),
            "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(
                np.log10(np.minimum(trigram_probs, 1)), doc_starts
            ),
        }
    )
