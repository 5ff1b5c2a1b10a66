"""Near-duplicate text detection using SimHash fingerprints joined on a grid of bit counts.

Each fingerprint is split into segments whose set-bit counts are its grid coordinates. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance. Each distinct fingerprint is replicated to all cells within half
the maximum distance of its point. Any two fingerprints within the maximum distance therefore
share a cell, where they are compared exactly. There are no false negatives.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct
from xxhash import xxh64_intdigest

from moodmill.llm.components import union_edges, add_connected_components
from moodmill.llm.documents import (
    DOC_KEY_COLUMNS,
    select_id_and_text,
    wrap_with_join_key,
)
from moodmill.llm.tasks import join_skewed_groups, map_texts, materialize
from moodmill.llm.tiles import BLOCK_ROWS, Pairs, compare_in_tiles, partition_into_tiles

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 16
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of a text's word-shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts with no words hash to zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts with no words
    are linked like any other. Duplicate rows are preserved. Documents with a null ID are
    included, but are ignored when choosing the component ID.
    """
    fingerprints = select_id_and_text(docs).select(
        "doc_id", fingerprint("text", shingle_words).alias("item")
    )
    grouped_df = group_fingerprints(materialize(fingerprints), "doc_id", max_distance)
    return grouped_df.select("doc_id", col("item").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per ``group_near_duplicates`` group, preserving all columns.

    The document with the smallest ``doc_id`` is kept, nulls last. Duplicate rows are reduced to
    one, while dissimilar texts that share an ID are both kept.
    """
    fingerprint_col = fingerprint("row.text", shingle_words).alias("item")
    fingerprints = materialize(
        wrap_with_join_key(select_id_and_text(docs)).select(
            *DOC_KEY_COLUMNS, fingerprint_col
        )
    )
    representative_keys = (
        group_fingerprints(fingerprints, "item", max_distance)
        .groupBy("component_id")
        .agg(F.min(struct(*DOC_KEY_COLUMNS)).alias("key"))
        .select("key.*")
    )
    return (
        wrap_with_join_key(docs)
        .join(representative_keys, DOC_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    name: str,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster rows by the fingerprint in ``item`` and add a ``component_id`` column.

    The component ID is the minimum of the column given by ``name`` in the connected component.
    More ``segments`` give sparser cells, but replicate each fingerprint to more of them.
    """
    distinct_df = materialize(
        fingerprints.groupBy("item").agg(
            F.min(name).alias("first_id"), count("*").alias("copies")
        )
    )
    cells = distinct_df.select("item", _grid_cell(segments).alias("cell")).select(
        "*",
        explode(
            lit(_neighbor_cell_offsets(segments, math.ceil(max_distance / 2)))
        ).alias("step"),
    )
    tiles = partition_into_tiles(
        cells.selectExpr("item", "cell + step AS bucket"), block_rows
    )
    verify_pairs = partial(_link_near_duplicates, max_distance=max_distance)
    edges = compare_in_tiles(tiles, verify_pairs, "item bigint, other bigint")
    components = materialize(
        add_connected_components(distinct_df, edges).drop("first_id")
    )
    return join_skewed_groups(fingerprints, components, ["item"], "copies").drop(
        "copies"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        bits[row] = 2 * bit_counts > len(words) - shingle_size + 1
    return pa.array(np.packbits(bits).view(np.int64))


def _grid_strides(segments: int) -> list[int]:
    """Return the strides that map coordinates to cell IDs, with padding between grid rows."""
    if segments not in (2, 4, 8, 16):
        raise ValueError("A fingerprint is cut into 2, 4, 8 or 16 segments.")
    return [(64 // segments + 3) ** axis for axis in range(segments)]


def _grid_cell(segments: int) -> Column:
    segment_bits = 64 // segments
    terms = (
        f"bit_count(shiftright(item, {axis * segment_bits}) & {2**segment_bits - 1}L) * {stride}L"
        for axis, stride in enumerate(_grid_strides(segments))
    )
    return expr(" + ".join(terms))


def _neighbor_cell_offsets(segments: int, radius: int) -> np.ndarray:
    """Return the cell ID offsets of all cells within the given Manhattan radius."""
    unit_offsets = [
        sign * stride for stride in _grid_strides(segments) for sign in (1, -1)
    ]
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + unit_offset for offset in offsets for unit_offset in unit_offsets
        }
    return np.array(sorted(offsets), np.int64)


def _link_near_duplicates(
    rows: pa.Table, pairs: Pairs, max_distance: int
) -> list[np.ndarray]:
    fingerprints = np.asarray(rows["item"])
    roots = np.arange(len(rows))
    bits = fingerprints.view(np.uint64)
    for left, right in pairs:
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        union_edges(roots, left[is_match], right[is_match])
    is_non_root = fingerprints != fingerprints[roots]
    return [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]
