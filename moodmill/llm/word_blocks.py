"""Encode texts as blocks of word ids, keeping the vocabulary as a distributed table.

A *block* is one row holding a few megabytes of complete documents. It is dictionary-encoded:
``tokens`` indexes the block's distinct words, and ``ids`` maps those to word ids. Consecutive
blocks form a *section*. Only the distinct words of a section are counted and joined with the
vocabulary, so a frequent word produces just one row per section.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from moodmill.llm.arrays import (
    extract_byte_ranges,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    find_word_bounds,
)
from moodmill.llm.tasks import Batches, map_batches, materialize, slice_text_batches
from moodmill.operators.staging import literal_table, repartition_if_small
from moodmill.sources.folders import Folder

BLOCK_BYTES = 8 * 2**20
BLOCKS_PER_SECTION = 8
BLOCK_SCHEMA = "doc_ids array<long>, lengths array<int>, trains array<boolean>, tokens binary, ids binary"


def encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as varints, returning the bytes and each value's offset.

    Each byte holds seven bits, least significant group first, plus a continuation bit. Frequent
    words have low ids, so they take one byte.
    """
    widths = np.ones(len(numbers), np.uint8)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        widths += numbers >= 2**bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1] + 8, np.uint8)
    # Bytes written past the end of a short varint are overwritten by the values that follow it.
    for byte_index in reversed(range(widths.max(initial=0))):
        data[byte_index:][offsets[:-1]] = (numbers >> 7 * byte_index).astype(
            np.uint8
        ) | 0x80
    data[offsets[1:] - 1] &= 0x7F
    return data[:-8], offsets


def decode_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary values produced by ``encode_varints`` into one flat integer array."""
    data = np.pad(flatten_to_bytes(encoded)[0], (8, 0))
    ends = np.flatnonzero(data[8:] < 0x80)
    numbers = data[8:].take(ends).astype(np.int64)
    has_more = np.ones(len(ends), np.uint8)
    for lookback in range(1, 9):
        prev_bytes = data[8 - lookback :].take(ends)
        has_more &= prev_bytes >> 7
        if not has_more.any():
            break
        numbers <<= 7 * has_more
        numbers |= prev_bytes & 0x7F * has_more
    return numbers


def split_into_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into blocks whose ids index the ``words`` of their ``section``.

    The first block of each section stores those words and their ``counts`` in training texts.
    A-Z is lowercased and text is split on ASCII whitespace. An empty token ends every text.
    """
    block_bytes = BLOCK_BYTES

    def build_blocks(batches: Batches) -> Iterator[Sequence]:
        blocks = map(_tokenize, slice_text_batches(batches, "text", block_bytes))
        while section := list(islice(blocks, BLOCKS_PER_SECTION)):
            columns, block_words, block_counts = zip(*section)
            words = pa.concat_arrays(block_words).dictionary_encode()
            ids = np.asarray(words.indices)
            section_vocabulary = words.dictionary, np.bincount(
                ids, np.concatenate(block_counts)
            )
            for block_index, word_ids in enumerate(
                np.split(ids, np.cumsum([*map(len, block_words)])[:-1])
            ):
                vocabulary_columns = (
                    _to_single_row_list(values[:0] if block_index else values)
                    for values in section_vocabulary
                )
                yield *columns[block_index], [
                    encode_varints(word_ids)[0].tobytes()
                ], *vocabulary_columns, [block_index]

    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    training_flag = coalesce(is_training, lit(False)).alias("trains")
    texts_df = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), text, training_flag)
    )
    return (
        map_batches(
            texts_df,
            build_blocks,
            f"{BLOCK_SCHEMA}, words array<binary>, counts array<int>, place int",
        )
        .withColumn("block", monotonically_increasing_id())
        .withColumn("section", col("block") - col("place"))
        .drop("place")
    )


def _tokenize(docs: pa.RecordBatch) -> tuple[list, pa.BinaryArray, np.ndarray]:
    """Return a block's columns through ``tokens``, its words (most frequent first) and their counts."""
    data, offsets = flatten_to_bytes(docs["text"])
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    bounds = find_word_bounds(data, offsets)
    word_offsets = np.searchsorted(bounds[0], offsets)
    starts, ends = (
        np.insert(positions, word_offsets[1:], offsets[1:]) for positions in bounds
    )
    words = extract_byte_ranges(data, starts, ends).dictionary_encode()
    tokens = np.asarray(words.indices)
    lengths = np.diff(word_offsets) + 1
    training_tokens = tokens[np.repeat(np.asarray(docs["trains"]), lengths)]
    counts = np.bincount(training_tokens, minlength=len(words.dictionary))
    frequency_order = np.argsort(-counts, kind="stable")
    encoded = encode_varints(np.argsort(frequency_order).take(tokens))[0].tobytes()
    columns = [
        *map(_to_single_row_list, (docs["doc_id"], lengths, docs["trains"])),
        [encoded],
    ]
    return columns, words.dictionary.take(frequency_order), counts[frequency_order]


def _to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap values in a single-row list array, copying them so the source batch can be freed."""
    return to_list_array(
        pa.concat_arrays([pa.array(values)]), np.array([0, len(values)])
    )


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded lookup from word id to count, for ids assigned in descending count order.

    ``N`` tokens have at most ``sqrt(2 * N)`` distinct counts, which bounds the table's size.
    """

    counts: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(cls, vocabulary_df: DataFrame) -> WordCounts:
        histogram = (
            vocabulary_df.groupBy("count").agg(count("*").alias("n_words")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        counts, n_words = (np.asarray(column, np.int64) for column in histogram.columns)
        return cls(np.append(counts, 0), lengths_to_offsets(n_words))

    @property
    def n_words(self) -> int:
        """The vocabulary size, which is also the id of out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(self.counts[:-1] @ np.diff(self.first_ids))

    def of_ids(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


def build_vocabulary(blocks_df: DataFrame, scratch: Folder) -> DataFrame:
    """Return each training ``word`` with its ``count`` and an ``id`` in descending count order."""
    counts_df = materialize(
        blocks_df.selectExpr("inline(arrays_zip(words, counts)) AS (word, count)")
        .filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        scratch,
    )
    # Number the sorted rows within each range partition, then offset them to get contiguous ids.
    position_columns = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    ranked_df = materialize(
        counts_df.orderBy(desc("count"), "word").withColumns(position_columns), scratch
    )
    partition_stats = sorted(
        ranked_df.groupBy("range").agg(F.min("place"), count("*")).collect()
    )
    first_ids = lengths_to_offsets([size for _, _, size in partition_stats]).tolist()
    offsets = [
        (partition_id, first_id - start)
        for (partition_id, start, _), first_id in zip(partition_stats, first_ids)
    ]
    offsets = broadcast(
        literal_table(blocks_df.sparkSession, offsets, "range int, shift bigint")
    )
    return ranked_df.join(offsets, "range").selectExpr(
        "word", "count", "place + shift AS id"
    )


def apply_vocabulary(
    blocks_df: DataFrame, vocabulary_df: DataFrame, unknown_id: int, scratch: Folder
) -> DataFrame:
    """Replace each block's section-local ``ids`` with vocabulary ids."""
    id_mapping_df = materialize(
        blocks_df.selectExpr("section", "posexplode(words) AS (number, word)")
        .join(vocabulary_df.hint("shuffle_hash"), "word")
        .select("section", "number", "id"),
        scratch,
    )

    def remap_ids(section: pa.Table, id_mapping: pa.Table) -> pa.Table:
        local_ids = [
            decode_varints(section["ids"][row : row + 1]) for row in range(len(section))
        ]
        global_ids = np.full(max(map(np.max, local_ids)) + 1, unknown_id)
        global_ids[np.asarray(id_mapping["number"], np.int64)] = np.asarray(
            id_mapping["id"]
        )
        encoded = [
            encode_varints(global_ids[word_ids])[0].tobytes() for word_ids in local_ids
        ]
        return section.set_column(section.column_names.index("ids"), "ids", [encoded])

    sections = (
        blocks_df.drop("words", "counts")
        .groupBy("section")
        .cogroup(id_mapping_df.groupBy("section"))
    )
    return sections.applyInArrow(remap_ids, f"{BLOCK_SCHEMA}, block long, section long")


def get_document_field(block: pa.Table | pa.RecordBatch, field: str) -> np.ndarray:
    """Return a block's per-document field, such as ``lengths`` or ``trains``, as a flat array."""
    return np.asarray(pc.list_flatten(block[field]))
