"""Trie-based byte-pair encoding (BPE) and decoding.

Removing the last token of an encoding yields the encoding of the remaining prefix. A word's
encoding is therefore determined by the last token of each of its prefixes: the unique token
ending at that position that is compatible with the preceding token. Each task builds a trie of
its distinct uncached words and computes these last tokens in a depth-first traversal, so a
prefix shared by many words is encoded only once.

Vocabularies are loaded from the JSON files of the ``tokenizers`` library, which also handles
normalisation and pre-tokenization.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from moodmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_positions,
    slice_by_weight,
)
from moodmill.llm.chunks import ChunkCache, Vocabulary, build_byte_alphabet
from moodmill.llm.documents import select_id_and_text
from moodmill.llm.tasks import SLICE_BYTES, map_texts

PAIR_CACHE_SIZE = 2**18


class WordTrie:
    """A trie with nodes stored in depth-first order.

    Words are inserted in sorted ``order``, so each adds one branch: the nodes after its common
    prefix with the previous word. A word's last symbol always gets a separate terminal node.
    """

    def __init__(self, words: pa.StringArray):
        self.order = np.asarray(pc.sort_indices(words))
        sorted_words = words.take(self.order)
        lengths = np.asarray(pc.utf8_length(sorted_words))
        strings = sorted_words.to_numpy(False)
        symbols = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
        word_idx = np.repeat(np.arange(len(words)), lengths)
        depth = segment_positions(lengths) + 1
        is_terminal = depth == lengths[word_idx]
        symbols = np.where(is_terminal, -1 - word_idx, symbols)
        position = np.arange(len(symbols))
        differs = (symbols != symbols[position - lengths[word_idx - 1]]) | (
            word_idx == 0
        )
        is_new = np.cumsum(differs) > lengths_to_offsets(differs)[position - depth + 1]
        self.height = int(lengths.max(initial=0))
        self._nodes = strings[word_idx[is_new]], depth[is_new], is_terminal[is_new]

    def depth_first(self) -> Iterator[tuple[str, int, bool]]:
        """Iterate over nodes as ``(word, depth, is_terminal)``; ``word`` passes through the node."""
        return zip(*(column.tolist() for column in self._nodes))


class MergeRules:
    """Encodes words using the BPE merge rules of a vocabulary."""

    def __init__(self, model: dict):
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain byte-pair vocabularies are supported.")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.pair_ranks = {}
        # Token ids by token text, for word-internal and word-final positions.
        self.inner, self.final = {}, {}
        for token_text, token in vocab.items():
            if len(token_text) == 1:
                self.inner[token_text] = token
            if token_text[1:] == word_suffix:
                self.final[token_text[:1]] = token
        # Map each token to the (rank, left token, right token) of the merge that produces it.
        self.origins = dict.fromkeys(
            [*self.inner.values(), *self.final.values()], (-1, None, None)
        )
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            parts, token = (vocab[left], vocab[right]), vocab[left + right]
            if all(part in self.origins for part in parts) and self._stay_apart(*parts):
                self.origins[token] = (rank, *parts)
                if self.inner.get(right) == parts[1]:
                    self.inner[left + right] = token
                if self.final.get(right.removesuffix(word_suffix)) == parts[1]:
                    self.final[left + right.removesuffix(word_suffix)] = token
            self.pair_ranks[parts] = rank
        ranks = {token: rank for token, (rank, _, _) in self.origins.items()}
        if any(
            ranks.get(part, 0) > rank
            for pair, rank in self.pair_ranks.items()
            for part in pair
        ):
            raise ValueError("A merge must come after the merges that make its parts.")
        self.stay_apart = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word. The words must be distinct."""
        trie = WordTrie(words)
        is_compatible = self.stay_apart
        # The last token and its start offset for each prefix of the current path, by depth.
        last_tokens = [0] * (trie.height + 1)
        last_starts = [0] * (trie.height + 1)
        reversed_ids, ends = [], [0]
        for word, depth, is_terminal in trie.depth_first():
            token_lookup = self.final if is_terminal else self.inner
            start = depth - 1
            token = token_lookup[word[start]]
            while start and (
                token is None or not is_compatible(last_tokens[start], token)
            ):
                start -= 1
                token = token_lookup.get(word[start:depth])
            if not is_terminal:
                last_tokens[depth], last_starts[depth] = token, start
                continue
            reversed_ids.append(token)
            while start:
                reversed_ids.append(last_tokens[start])
                start = last_starts[start]
            ends.append(len(reversed_ids))
        ids = to_list_array(
            np.array(reversed_ids[::-1], np.int32), ends[-1] - np.array(ends[::-1])
        )
        return ids.take(np.argsort(trie.order[::-1]))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible: their joined text encodes to the same pair.

        Undoes their merges in reverse rank order. The tokens are compatible unless, at some
        step, the subtokens at the boundary have a merge rule that would have applied first.
        """
        rank_limit = math.inf
        while self.pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_part = self.origins[left]
            right_rank, right_part, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_part, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_part, right_rank + 1
            else:
                return True
        return False


class TrieVocabulary(Vocabulary):
    """A vocabulary that encodes words with ``MergeRules`` and supports decoding."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.decoder = (json.loads(definition)["decoder"] or {}).get("type")
        if self.decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {self.decoder} is not supported.")

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        return self._merges.encode_words(words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = np.asarray(pc.list_flatten(ids).fill_null(-1))
        in_range = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        token_bytes = self._spellings.take(pa.array(flat_ids, mask=~in_range))
        offsets = lengths_to_offsets(np.asarray(pc.list_value_length(ids).fill_null(0)))
        if token_bytes.null_count:
            offsets = lengths_to_offsets(np.asarray(token_bytes.is_valid()))[offsets]
        token_lists = to_list_array(token_bytes.drop_null(), offsets)
        if self.decoder is None:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _merges(self) -> MergeRules:
        return MergeRules(json.loads(self.definition)["model"])

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        vocab = json.loads(self.definition)["model"]["vocab"] | self.added
        byte_map = (
            {symbol: n for n, symbol in enumerate(build_byte_alphabet())}
            if self.decoder
            else {}
        )
        token_bytes = [None] * (max(vocab.values()) + 1)
        for text, token in vocab.items():
            is_byte_level = all(symbol in byte_map for symbol in text)
            token_bytes[token] = (
                bytes(map(byte_map.get, text)) if is_byte_level else text.encode()
            )
        return pa.array(token_bytes, pa.binary())


class BytePairCodec:
    """Column functions that encode and decode with the vocabulary in a tokenizer's JSON file.

    Texts are encoded in full, without extra tokens, truncation or padding. A special token that
    appears literally in a text is encoded as that token. Null texts are treated as empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = TrieVocabulary.share(spark, path)

    def encode(self, text: str | Column) -> Column:
        """Encode a text column as arrays of token ids."""
        return map_texts(ChunkCache(self._vocabulary).encode, "array<int>", text)

    def decode(self, ids: str | Column) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped.

        If the vocabulary has no decoder, the token strings are joined with spaces.
        """
        vocabulary = self._vocabulary

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                lengths = np.asarray(pc.list_value_length(batch).fill_null(0))
                for batch_slice in slice_by_weight(lengths, SLICE_BYTES):
                    yield vocabulary.value.decode(batch[batch_slice])

        return arrow_udf(decode, "string")(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, token ``ids`` and ``decoded`` text per document, keeping duplicates."""
        vocabulary = self._vocabulary
        cache = ChunkCache(self._vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = cache.encode(texts)
            decoded = vocabulary.value.decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        result = map_texts(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", "text"
        )
        return (
            select_id_and_text(docs)
            .select("doc_id", result.alias("both"))
            .select("doc_id", "both.*")
        )
