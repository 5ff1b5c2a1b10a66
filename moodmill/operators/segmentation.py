"""Chinese word segmentation using a dictionary with ``word`` and ``frequency`` columns.

Each run of ASCII letters and digits is one token, and spaces are only delimiters. A small
dictionary is sent to every task. A larger one stays distributed and is joined to the texts, so
each row gets only the words it contains. Runs are deduplicated per batch before segmentation.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    expr,
    lit,
    regexp_extract_all,
    when,
)

from moodmill.functions.sql import sql_literal_list
from moodmill.functions.text import CHINESE_CHAR_RANGE, has_chinese
from moodmill.operators.batches import group_positions_by_value
from moodmill.operators.skew import join_lookup
from moodmill.operators.staging import BROADCAST_ROWS, collect_if_small, materialize
from moodmill.session import ship_library

LATIN_RUN = "[a-zA-Z0-9]+"
CHINESE_RUN = f"[{CHINESE_CHAR_RANGE}]+"
TIE_TOLERANCE = 1e-9
PATTERN_FAN_OUT = 12
CHARACTER_BYTES = 3

WordIndex = dict[int, tuple[np.ndarray, np.ndarray]]


class Segmenter:
    """Segments cleaned text by longest match or maximum probability."""

    def __init__(self, dictionary: DataFrame, broadcast_rows: int = BROADCAST_ROWS):
        self._dictionary = dictionary.selectExpr(
            "word", "greatest(frequency, 1) AS frequency"
        )
        collected = collect_if_small(self._dictionary, broadcast_rows)
        self._frequencies = (
            None if collected is None else dict(zip(*collected.to_pydict().values()))
        )

    def longest_match(
        self, df: DataFrame, key: str, text: str, output_col: str
    ) -> DataFrame:
        """Tokenize ``text`` into ``output_col`` using forward maximum matching.

        Falls back to a single character where no word matches. The result is null for texts
        with no Chinese characters.
        """
        if self._frequencies is None:
            df = self._with_own_words(df, key, text)
            tokens = _cut(text, None, log_total=0.0, greedy=True)["tokens"]
        else:
            words = sorted(filter(re.compile(CHINESE_RUN).fullmatch, self._frequencies))
            pattern = lit(
                "|".join(
                    filter(
                        None,
                        [
                            LATIN_RUN,
                            _build_longest_match_pattern(words),
                            f"[{CHINESE_CHAR_RANGE}]",
                        ],
                    )
                )
            )
            tokens = regexp_extract_all(text, pattern, 0)
        return df.withColumn(output_col, when(has_chinese(text), tokens)).drop(
            "_own_words"
        )

    def most_probable(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Add the ``tokens`` and ``log_probability`` of the most probable unigram segmentation.

        A token's probability is its relative frequency; an out-of-vocabulary character has
        frequency 1. Ties go to the segmentation with the longer token first.
        """
        if self._frequencies is None:
            total_frequency = self._dictionary.selectExpr(
                "sum(double(frequency))"
            ).first()[0]
            df = self._with_own_words(df, key, text)
            broadcast_index = None
        else:
            total_frequency = sum(self._frequencies.values())
            broadcast_index = df.sparkSession.sparkContext.broadcast(
                _build_word_index(self._frequencies.items())
            )
        segmented_df = df.withColumn(
            "_cut",
            _cut(text, broadcast_index, math.log(total_frequency or 1), greedy=False),
        )
        return segmented_df.select("*", "_cut.*").drop("_cut", "_own_words")

    def _with_own_words(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Add ``_own_words``: the dictionary words found in each text, with their frequencies."""
        df = materialize(df)
        word_lengths = self._dictionary.selectExpr("collect_set(length(word))").first()[
            0
        ] or [1]
        runs = regexp_extract_all(text, lit(CHINESE_RUN), 0)
        substrings_expr = f"transform(array({sql_literal_list(word_lengths)}), n -> substring(run, start, n))"
        candidates_df = (
            df.select(key, explode(runs).alias("run"))
            .selectExpr(key, "run", "explode(sequence(1, length(run))) AS start")
            .selectExpr(key, f"explode({substrings_expr}) AS word")
        )
        matched_words_df = (
            join_lookup(candidates_df, self._dictionary, ["word"])
            .filter("frequency IS NOT NULL AND word != ''")
            .groupBy(key)
            .agg(expr("collect_set(struct(word, frequency)) AS _own_words"))
        )
        return df.join(matched_words_df, key, "left")


def _build_longest_match_pattern(words: Sequence[str]) -> str:
    """Build a regex matching the longest word at the current position. ``words`` must be sorted.

    Lookaheads narrow down the first character by range, so a match tries a few dozen
    alternatives rather than the whole dictionary.
    """
    by_first_char = [
        list(group) for _, group in groupby(words, key=lambda word: word[0])
    ]
    if len(by_first_char) <= 1:
        return "|".join(reversed(words))
    step = math.ceil(len(by_first_char) / PATTERN_FAN_OUT)
    buckets = [
        [word for group in by_first_char[start : start + step] for word in group]
        for start in range(0, len(by_first_char), step)
    ]
    return "|".join(
        f"(?=[{bucket[0][0]}-{bucket[-1][0]}])(?:{_build_longest_match_pattern(bucket)})"
        for bucket in buckets
    )


def _build_word_index(frequencies: Iterable[tuple[str, int]]) -> WordIndex:
    """Map each word length to its sorted, UTF-8 encoded Chinese words and their log frequencies."""
    is_chinese = re.compile(CHINESE_RUN).fullmatch
    by_length = defaultdict(list)
    for word, frequency in frequencies:
        if is_chinese(word):
            by_length[len(word)].append((word.encode(), math.log(frequency)))
    return {
        length: tuple(map(np.array, zip(*sorted(entries))))
        for length, entries in by_length.items()
    }


def _cut(
    text: str, broadcast_index: Broadcast | None, log_total: float, greedy: bool
) -> Column:
    """Segment a text column using the broadcast index if given, else each batch's ``_own_words``."""
    ship_library(SparkSession.active())

    @arrow_udf("struct<tokens: array<string>, log_probability: double>")
    def segment_batch(runs: pa.Array, matched_words: pa.Array) -> pa.Array:
        if broadcast_index is None:
            entries = pa.Table.from_struct_array(pc.list_flatten(matched_words))
            entries = entries.group_by(["word", "frequency"]).aggregate([])
        word_index = (
            broadcast_index.value
            if broadcast_index
            else _build_word_index(zip(*entries.to_pydict().values()))
        )
        encoded_runs = pc.list_flatten(runs).dictionary_encode()
        run_tokens, run_log_probs = _segment_runs(
            encoded_runs.dictionary, word_index, log_total, greedy
        )
        run_tokens = run_tokens.take(encoded_runs.indices)
        row_indices = np.asarray(pc.list_parent_indices(runs))
        row_offsets = run_tokens.offsets.take(
            np.searchsorted(row_indices, np.arange(len(runs) + 1))
        )
        tokens = pa.ListArray.from_arrays(row_offsets, run_tokens.values)
        log_probs = np.bincount(
            row_indices, run_log_probs[np.asarray(encoded_runs.indices)], len(runs)
        ).astype(float)
        return pa.StructArray.from_arrays(
            [tokens, log_probs], ["tokens", "log_probability"]
        )

    runs = regexp_extract_all(text, lit(f"{LATIN_RUN}|{CHINESE_RUN}"), 0)
    return segment_batch(
        when(has_chinese(text), runs), lit(0) if broadcast_index else "_own_words"
    )


def _segment_runs(
    runs: pa.StringArray, word_index: WordIndex, log_total: float, greedy: bool
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the tokens and log probability of each run.

    Uses right-to-left dynamic programming, vectorized across runs. A unit is one Chinese
    character or a whole Latin run. With ``greedy``, the longest matching word is always chosen.
    """
    utf8_bytes = np.frombuffer("".join(runs.to_numpy(False)).encode(), np.uint8)
    run_offsets = np.append(0, np.cumsum(pc.binary_length(runs), dtype=np.int64))
    unit_offsets = np.union1d(run_offsets, np.flatnonzero(utf8_bytes >= 0xC0))
    first_units = np.searchsorted(unit_offsets, run_offsets)
    unit_starts = unit_offsets[:-1]
    remaining = np.repeat(first_units[1:], np.diff(first_units)) - np.arange(
        len(unit_starts)
    )

    # Log probability of each candidate token, indexed by length (longest first) and start unit.
    lengths = np.array(
        sorted({1, *(n for n in word_index if n <= remaining.max(initial=0))})
    )[::-1]
    token_log_probs = np.full((len(lengths), len(unit_starts)), -np.inf)
    token_log_probs[-1] = np.where(utf8_bytes[unit_starts] < 0x80, 0, -log_total)
    padded = np.pad(utf8_bytes, (0, CHARACTER_BYTES * lengths[0]))
    for length, log_probs in zip(lengths.tolist(), token_log_probs):
        if length in word_index:
            words, log_frequencies = word_index[length]
            tokens = np.ndarray(utf8_bytes.shape, words.dtype, padded, strides=(1,))[
                unit_starts
            ]
            positions = np.searchsorted(words, tokens).clip(max=len(words) - 1)
            is_match = (words[positions] == tokens) & (remaining >= length)
            log_probs[is_match] = log_frequencies[positions[is_match]] - log_total

    best_scores = np.zeros(len(unit_starts) + lengths[0])
    best_lengths = np.zeros(len(unit_starts), np.int64)
    for n_remaining, units in group_positions_by_value(remaining).items():
        scores = (
            token_log_probs[:, units]
            + best_scores[units + lengths[:, None]] * (lengths < n_remaining)[:, None]
        )
        is_eligible = (
            np.isfinite(scores)
            if greedy
            else scores >= scores.max(axis=0) - TIE_TOLERANCE
        )
        selected = is_eligible.argmax(axis=0)
        best_scores[units], best_lengths[units] = (
            scores[selected, np.arange(len(units))],
            lengths[selected],
        )

    is_boundary = np.arange(len(unit_offsets)) == len(unit_starts)
    units = first_units[:-1]
    while len(units):
        is_boundary[units] = True
        units = (units + best_lengths[units])[best_lengths[units] < remaining[units]]
    token_offsets = unit_offsets[is_boundary].astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(utf8_bytes)
    )
    list_offsets = np.searchsorted(token_offsets, run_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, tokens), best_scores[first_units[:-1]]
