"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
few words is compressed with both, and is flagged if the toxic dictionary saves at least a
calibrated number of extra bytes. Logistic regression maps the count and density of a text's
flagged windows to a probability.

Toxic texts consist mostly of non-toxic words, so dictionaries of each class's most *frequent*
segments would be nearly identical. Each is instead built from the *discriminative* segments
of its class. Segments are words, so scripts written without spaces must be tokenized first.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr
from xxhash import xxh64_intdigest

from moodmill.llm.arrays import lengths_to_offsets, segment_positions
from moodmill.llm.documents import select_id_and_text, wrap_with_join_key
from moodmill.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    materialize,
    slice_text_batches,
    to_utf8_bytes,
)
from moodmill.operators.batches import from_matrix, to_matrix
from moodmill.operators.sampling import sample_rows
from moodmill.operators.staging import create_scratch_folder, repartition_if_small
from moodmill.sources.folders import Folder

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
N_FOLDS = 3
CANDIDATE_WORDS = 50_000
DICTIONARY_WORDS = 4000
MAX_WORD_BYTES = 32

# Minimum between-class rate ratio and G statistic for a word to count as discriminative.
# Few or noisy labels cannot reach these thresholds, so each is capped at half the top words' value.
RATE_RATIO = 25
EVIDENCE = 18
MIN_RATE_RATIO = 3
N_TOP_WORDS = 9

# A wide separator makes a whole-word match save clearly more bytes than a partial match.
WORD_SEPARATOR = b"  "
# zstandard does not entropy-code literals in windows this short, so only matches affect the size.
WINDOW_PATTERN = re.compile(rb"[^ ](?:.{0,43}[^ ]{1,14})?")
MIN_MATCH = 6
# A block that barely compresses is stored raw. The trailing padding makes every window compress.
FRAME_TEMPLATE = WORD_SEPARATOR + b"%s" + WORD_SEPARATOR + b"\x01" * 32
# Entries are padded so that the offset of one match cannot hit another entry by chance.
ENTRY_BYTES = 192
SAVING_THRESHOLDS = (1, 2, 3, 4, 6)
PASSAGE_WINDOWS = 24

_SEPARATORS = string.punctuation.encode() + bytes(range(0x20))
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, texts: Sequence[bytes], thresholds: Sequence[int]) -> np.ndarray:
        """Compute three ``log1p`` features per text and bytes-saved threshold: flagged windows,
        maximum flagged windows in any passage, and total windows."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_non_toxic = _build_compressor(self.ordinary).compress
        windows = [
            WINDOW_PATTERN.findall(WORD_SEPARATOR.join(_words(text))) for text in texts
        ]
        sizes = np.array([len(text_windows) for text_windows in windows], np.int64)
        frames = [
            FRAME_TEMPLATE % window
            for text_windows in windows
            for window in text_windows
        ]
        bytes_saved = np.subtract(
            *(
                [*map(len, map(compress, frames))]
                for compress in (compress_non_toxic, compress_toxic)
            )
        )
        text_indices = np.repeat(np.arange(len(texts)), sizes)
        ends = np.arange(len(frames)) + 1
        passage_starts = ends - np.minimum(
            segment_positions(sizes) + 1, PASSAGE_WINDOWS
        )
        counts = np.zeros((len(thresholds), 3, len(texts)), np.int64)
        for threshold, (n_flagged, max_per_passage, n_windows) in zip(
            thresholds, counts
        ):
            prefix_sums = lengths_to_offsets(bytes_saved >= threshold)
            n_flagged[:], n_windows[:] = (
                np.diff(prefix_sums[lengths_to_offsets(sizes)]),
                sizes,
            )
            np.maximum.at(
                max_per_passage,
                text_indices,
                prefix_sums[ends] - prefix_sums[passage_starts],
            )
        return np.log1p(counts.transpose(2, 0, 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, bytes-saved threshold for flagging a window, and logistic weights."""

    dictionaries: CompressionDictionaries
    saving: int
    weights: np.ndarray

    def score(self, text: str | Column) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or empty."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = self.dictionaries.evidence(texts.to_pylist(), [self.saving])[:, 0]
        return pa.array(
            np.where(
                features[:, 2] > 0, _predict_probabilities(features, self.weights), 0
            )
        )


def train_toxicity(
    docs: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on a sample of at most ``max_examples`` documents whose ``labels_df.toxic`` is 0 or 1.

    Other labels and null ids are ignored, and an id with both labels counts as toxic. Most
    near-duplicates are removed to avoid overfitting to a repeated text. The threshold and the
    logistic regression are calibrated on out-of-fold features. Without toxic examples, every
    score is low.
    """
    scratch = create_scratch_folder(docs.sparkSession)
    labeled_df = labels_df.filter("toxic IN (0, 1)").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    labeled_df = materialize(
        labeled_df.groupBy("doc_id").agg(expr("int(max(toxic)) AS toxic")), scratch
    )
    sample_df = broadcast(sample_rows(labeled_df, "doc_id", max_examples))
    texts_df = select_id_and_text(docs).join(sample_df, "doc_id").drop("doc_id")
    examples_df = (
        texts_df.withColumn("sketch", map_texts(_compute_minhashes, "bigint", "text"))
        .groupBy("sketch", "toxic")
        .agg(F.min(to_utf8_bytes("text")).alias("text"))
        .withColumn("fold", col("sketch") % N_FOLDS)
    )
    examples_df = sample_rows(materialize(examples_df, scratch), "sketch", max_examples)

    words, counts, totals = _count_words(examples_df, scratch)
    fold_dictionaries = [
        _train_dictionaries(
            words, counts.sum(1) - counts[:, fold], totals.sum(0) - totals[fold]
        )
        for fold in range(N_FOLDS)
    ]
    schema = "toxic int, evidence array<double>"
    out_of_fold = map_batches(
        examples_df,
        partial(_compute_out_of_fold_features, by_fold=fold_dictionaries),
        schema,
    ).toArrow()
    scratch.discard()

    labels = np.asarray(out_of_fold["toxic"])
    features = to_matrix(out_of_fold["evidence"], 3 * len(SAVING_THRESHOLDS)).reshape(
        -1, len(SAVING_THRESHOLDS), 3
    )
    fits = [
        _fit_logistic_regression(features[:, i], labels)
        for i in range(len(SAVING_THRESHOLDS))
    ]
    best_index = int(np.argmin([round(loss, 6) for _, loss in fits]))
    dictionaries = _train_dictionaries(words, counts.sum(1), totals.sum(0))
    return ToxicityModel(
        dictionaries, SAVING_THRESHOLDS[best_index], fits[best_index][0].round(9)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` based only on the text for each row, duplicates included."""
    return select_id_and_text(docs).select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep documents that score below ``threshold``, including null and empty texts."""
    return (
        wrap_with_join_key(repartition_if_small(docs))
        .filter(model.score("row.text") < threshold)
        .select("row.*")
    )


def _words(text: bytes) -> list[bytes]:
    return text.lower().translate(_TO_SPACES).split()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=MIN_MATCH,
        window_log=22,
        hash_log=18,
        chain_log=22,
        search_log=8,
        write_content_size=False,
    )
    # The first and last few bytes of a dictionary are never matched.
    padded = bytes(16) + content + bytes(16)
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash over five-word shingles. Near-duplicates usually share it."""
    minhashes = []
    for text in texts.to_pylist():
        words = text.split()
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(5))))
        minhashes.append(
            min(map(xxh64_intdigest, shingles), default=xxh64_intdigest(text)) >> 1
        )
    return pa.array(minhashes, pa.int64())


def _count_words(
    examples_df: DataFrame, scratch: Folder
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return each class's most frequent words, plus their document frequencies and the total
    document counts, both by fold and class.

    Texts in which a word has the same preceding word count once for that word, since they may
    just share a passage.
    """

    def extract_word_contexts(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_text_batches(batches, "text"):
            contexts = []
            for minhash, text in zip(
                batch["sketch"].to_pylist(), batch["text"].to_pylist()
            ):
                words = _words(text)
                # Add an empty sentinel word to every text, so its counts give the document totals.
                contexts.append(
                    dict(zip([b"", *words], [b"%d" % minhash, b"", *words]))
                )
            context_maps = pa.array(contexts, pa.map_(pa.binary(), pa.binary()))
            yield batch["sketch"], batch["toxic"], context_maps

    schema = "sketch bigint, toxic int, contexts map<binary, binary>"
    count_exprs = (
        f"count_if(fold = {fold} AND toxic = {label})"
        for fold in range(N_FOLDS)
        for label in (0, 1)
    )
    counts_df = materialize(
        map_batches(examples_df, extract_word_contexts, schema)
        .selectExpr("sketch", "toxic", "explode(contexts) AS (word, context)")
        .filter(f"length(word) <= {MAX_WORD_BYTES}")
        .groupBy("word", F.hash("context"), "toxic")
        .agg((F.min("sketch") % N_FOLDS).alias("fold"))
        .groupBy("word")
        .agg(
            expr(f"array({', '.join(count_exprs)}) AS counts"),
            expr("count_if(toxic = 1) AS n_toxic"),
            expr("count_if(toxic = 0) AS n_ordinary"),
        ),
        scratch,
    )
    top_toxic_df, top_non_toxic_df = (
        counts_df.orderBy(desc(count_col), "word").limit(CANDIDATE_WORDS)
        for count_col in ("n_toxic", "n_ordinary")
    )
    candidates = (
        top_toxic_df.union(top_non_toxic_df).distinct().toArrow().sort_by("word")
    )
    counts = to_matrix(candidates["counts"], 2 * N_FOLDS).reshape(-1, N_FOLDS, 2)
    return candidates["word"].to_pylist()[1:], counts[1:], counts[:1].sum(axis=0)


def _train_dictionaries(
    words: list[bytes], counts: np.ndarray, totals: np.ndarray
) -> CompressionDictionaries:
    """Build a dictionary from the discriminative words of each class.

    If a toxic word shares a substring with non-toxic words, it is also added to the non-toxic
    dictionary as a prefix and as a suffix, so that only a whole-word match saves any bytes.
    """

    def extract_ngrams(word: bytes) -> set[bytes]:
        padded = WORD_SEPARATOR + word + WORD_SEPARATOR
        size = MIN_MATCH - 1
        return {padded[i : i + size] for i in range(len(padded) - size + 1)}

    non_toxic_entries, toxic_words = (
        [words[i] for i in indices]
        for indices in _select_discriminative_words(counts, totals)
    )
    non_toxic_words = sorted(
        {words[i] for i in np.flatnonzero(counts[:, 0])} - set(toxic_words)
    )
    non_toxic_text = WORD_SEPARATOR.join([*non_toxic_words, b""])
    non_toxic_ngrams = extract_ngrams(non_toxic_text)
    non_toxic_entries = [
        WORD_SEPARATOR + word + WORD_SEPARATOR for word in non_toxic_entries
    ]
    for word in toxic_words:
        suffix = word if word[1:] + WORD_SEPARATOR in non_toxic_text else word[2:]
        affix_entry = (
            (WORD_SEPARATOR + word).ljust(ENTRY_BYTES // 2, b"\0")
            + suffix
            + WORD_SEPARATOR
        )
        non_toxic_entries.append(
            affix_entry if extract_ngrams(word) & non_toxic_ngrams else b""
        )
    contents = [
        WORD_SEPARATOR + word + WORD_SEPARATOR for word in toxic_words
    ], non_toxic_entries
    return CompressionDictionaries(
        *(
            b"".join(e.ljust(ENTRY_BYTES, b"\0") for e in entries)
            for entries in contents
        )
    )


def _select_discriminative_words(
    counts: np.ndarray, totals: np.ndarray
) -> list[np.ndarray]:
    """Return the indices of each class's discriminative words, ranked by G statistic."""
    rates = counts / np.maximum(totals, 1)
    expected = counts.sum(axis=1, keepdims=True) * totals / max(totals.sum(), 1)
    g_stats = 2 * (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=1)
    ratios = rates.max(axis=1) / np.maximum(rates.min(axis=1), 1e-9)
    g_stats[ratios < MIN_RATE_RATIO] = 0
    if g_stats.any():
        top_indices = np.argsort(-g_stats, kind="stable")[:N_TOP_WORDS]
        g_stats[ratios < min(RATE_RATIO, np.median(ratios[top_indices]) / 2)] = 0
    threshold = min(EVIDENCE, g_stats.max(initial=0) / 2)
    selected = np.argsort(-g_stats, kind="stable")[
        : np.count_nonzero(g_stats > threshold)
    ]
    return [
        selected[rates[selected].argmax(axis=1) == label][:DICTIONARY_WORDS]
        for label in (0, 1)
    ]


def _compute_out_of_fold_features(
    batches: Batches, by_fold: Sequence[CompressionDictionaries]
) -> Iterator[Sequence]:
    for batch in slice_text_batches(batches, "text"):
        for fold, dictionaries in enumerate(by_fold):
            fold_rows = batch.filter(np.asarray(batch["fold"]) == fold)
            features = dictionaries.evidence(
                fold_rows["text"].to_pylist(), SAVING_THRESHOLDS
            )
            yield fold_rows["toxic"], from_matrix(
                features.reshape(len(fold_rows), 3 * len(SAVING_THRESHOLDS))
            )


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((weights[0] + (features * weights[1:]).sum(axis=1)) / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return weights fit by Newton's method and their log loss. A weak prior assumes toxicity is rare."""
    prior, reg_param = np.array([-3.0, 0, 0, 0]), 0.1
    design = np.column_stack([np.ones(len(labels)), features])
    weights = prior.copy()
    for _ in range(100):
        probs = _predict_probabilities(features, weights)
        gradient = design.T @ (probs - labels) + reg_param * (weights - prior)
        hessian = (design.T * probs * (1 - probs)) @ design + reg_param * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    likelihoods = np.where(labels, probs, 1 - probs)
    return weights, float(-np.log(np.maximum(likelihoods, 1e-12)).sum())
