"""Chunked tokenization with a per-task cache to avoid re-encoding repeated chunks."""

from __future__ import annotations

import codecs
import json
import os
import re
from functools import cached_property
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from moodmill.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
)
from moodmill.session import ship_library

MEMO_BYTES = 32 * 2**20

# Pre-tokenization pattern that drops whitespace and splits letters from trailing punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Fast path: most chunks are a single word of Latin letters and need no Unicode tables.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Safe as a marker: no word starts with this character after mapping to the byte-level alphabet.
ADDED_TOKEN_MARKER = "\0"
TOKEN_IDS_TYPE = pa.list_(pa.int32())


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def build_byte_alphabet() -> str:
    """Build the byte-level alphabet: printable bytes map to themselves, others to U+0100 and up."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return "".join(
        chr(0x100 + unprintable.index(n) if n in unprintable else n)
        for n in range(0x100)
    )


class Vocabulary:
    """A byte-level tokenizer in the ``tokenizers`` JSON format, loaded once per worker.

    ``cuts_texts`` is true if splitting a text into chunks is known to preserve its token ids.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError("Added tokens must be matched literally.")

        normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        word_split = {
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        collapse_spaces = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        self.drops_space = pre_tokenizers[:1] == [{"type": "Split", **word_split}]
        self.lowers = {"type": "Lowercase"} in normalizers
        safe_steps = [
            {"type": "NFC"},
            {"type": "Lowercase"},
            *[collapse_spaces] * self.drops_space,
        ]
        remaining_steps = [
            (step["type"], step.get("add_prefix_space"), step.get("use_regex"))
            for step in pre_tokenizers[self.drops_space :]
        ]
        if not any(step["type"] == "ByteLevel" for step in pre_tokenizers):
            raise ValueError("Only byte-level vocabularies are supported.")
        self.cuts_texts = (
            remaining_steps == [("ByteLevel", False, not self.drops_space)]
            and all(step in safe_steps for step in normalizers)
            and not any(re.search(r"[\s.,]", token) for token in self.added)
        )

    @classmethod
    def share(cls, spark: SparkSession, path: str) -> Broadcast:
        """Load a tokenizer file and broadcast the vocabulary to the executors."""
        ship_library(spark)
        return spark.sparkContext.broadcast(cls(Path(path).read_text(encoding="utf-8")))

    def encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each chunk."""
        is_plain = (
            np.asarray(pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN))
            & self.cuts_texts
        )
        word_lists = [
            self._words_of(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        words = [
            *self._plain_words(chunks.filter(is_plain)),
            *chain.from_iterable(word_lists),
        ]
        distinct = pa.array(words, pa.string()).dictionary_encode()
        is_added = pc.starts_with(distinct.dictionary, ADDED_TOKEN_MARKER)
        added_ids = [
            [self.added[word.as_py()[1:]]]
            for word in distinct.dictionary.filter(is_added)
        ]
        regular_ids = self.encode_words(distinct.dictionary.filter(pc.invert(is_added)))
        ids = _restore_order(
            is_added,
            pa.concat_arrays([pa.array(added_ids, TOKEN_IDS_TYPE), regular_ids]),
        )
        ids = ids.take(distinct.indices)
        word_offsets = lengths_to_offsets(
            [1] * is_plain.sum() + list(map(len, word_lists))
        )
        return _restore_order(
            is_plain, to_list_array(ids.values, np.asarray(ids.offsets)[word_offsets])
        )

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word in an array of distinct words."""
        ids, offsets, get_id = [], [0], attrgetter("id")
        for tokens in map(self._tokenizer.model.tokenize, words.to_numpy(False)):
            ids += map(get_id, tokens)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _plain_words(self, chunks: pa.StringArray) -> list[str]:
        joined = ",".join([*chunks.to_numpy(False), ""])
        joined = joined.replace(" ", "") if self.drops_space else joined
        joined = joined.lower() if self.lowers else joined
        return codecs.charmap_decode(joined.encode(), "strict", build_byte_alphabet())[
            0
        ].split(",")[:-1]

    def _words_of(self, chunk: str) -> list[str]:
        """Split a chunk into words and added tokens, prefixing the latter with the marker."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        words = []
        for part in self._added_pattern.split(chunk):
            if part in self.added:
                words.append(ADDED_TOKEN_MARKER + part)
            elif part := normalizer.normalize_str(part) if normalizer else part:
                words += [word for word, _ in pre_tokenizer.pre_tokenize_str(part)]
        return words

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        alternatives = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        return re.compile(f"({alternatives or '(?!)'})")


class ChunkCache:
    """Encodes texts with a per-task chunk cache that is cleared when it exceeds ``MEMO_BYTES``."""

    def __init__(self, vocabulary: Broadcast):
        self.vocabulary = vocabulary
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(texts)
        supports_chunking = self.vocabulary.value.cuts_texts
        bounds = (
            _find_chunk_bounds(data, offsets)
            if supports_chunking
            else np.unique(offsets)
        )
        chunks = to_binary_array(data, bounds).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return to_list_array(
            ids.values, np.asarray(ids.offsets)[np.searchsorted(bounds, offsets)]
        )

    def _ids_of(self, distinct: pa.BinaryArray) -> pa.ListArray:
        if self.chunks.nbytes + self.ids.nbytes > MEMO_BYTES:
            self._forget()
        input_indices = np.asarray(
            pc.index_in(self.chunks, distinct).fill_null(len(distinct))
        )
        cache_indices = np.full(len(distinct) + 1, -1)
        cache_indices[input_indices] = np.arange(len(self.chunks))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self.chunks) + np.arange(len(cache_misses))
        new_chunks = distinct.take(cache_misses)
        new_ids = self.vocabulary.value.encode_chunks(new_chunks.cast(pa.string()))
        self.chunks = pa.concat_arrays([self.chunks, new_chunks])
        self.ids = pa.concat_arrays([self.ids, new_ids])
        return self.ids.take(cache_indices[:-1])

    def _forget(self) -> None:
        self.chunks, self.ids = pa.array([], pa.binary()), pa.array([], TOKEN_IDS_TYPE)


def _restore_order(
    mask: pa.BooleanArray | np.ndarray, partitioned: pa.Array
) -> pa.Array:
    """Undo a stable partition that moved the values selected by ``mask`` to the front."""
    return partitioned.take(np.argsort(np.argsort(~np.asarray(mask), kind="stable")))


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return [] if step is None else step.get(sequence_key, [step])


def _find_chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets that never split a word: before a space or newline adjacent to a visible ASCII
    character, and between an ASCII letter and a full stop or comma."""
    is_visible = data - np.uint8(0x21) < 0x5E
    is_space = data == 0x20
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
