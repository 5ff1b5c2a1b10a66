"""Exact substring deduplication using suffix arrays.

A *window* is the ``length`` bytes starting at a given position in a text. Identical windows are
adjacent in a suffix array, so they only need to be sorted in the same partition:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter, fixed-length substrings.
   Identical windows have the same anchor. Consecutive windows with the same anchor form a
   *piece*. A piece with a unique anchor cannot contain a duplicate, so it is never extracted.
2. Each distinct remaining piece is extracted once, and the pieces are partitioned by anchor.
3. Each task sorts the suffixes of its pieces blockwise (``suffix_sort``) and compares adjacent
   suffixes.
4. The pieces of a hot anchor, one with too much data for a single task, are processed recursively
   as separate texts with longer anchors. At the last level the anchor covers the whole window.

Bytes are compared exactly within an anchor; pieces are deduplicated on 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from moodmill.llm.arrays import (
    sliding_uint64_view,
    flatten_to_bytes,
    to_list_array,
    segment_positions,
    flag_run_starts,
    slice_by_weight,
    rebatch_by_group,
)
from moodmill.llm.documents import DOC_KEY_COLUMNS, wrap_with_join_key, unwrap_with_text
from moodmill.llm.suffix_sort import SuffixSorter
from moodmill.llm.tasks import (
    SLICE_BYTES,
    Batches,
    join_skewed_groups,
    map_batches,
    materialize,
    slice_text_batches,
)
from moodmill.operators.staging import create_scratch_folder, repartition_if_small

MIN_DUPLICATE_BYTES = 200
HOT_ANCHOR_BYTES = 2**20
# Anchor length at each recursion level, as a fraction of the window length.
ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 0.95, 1.0)
WINDOWS_PER_PIECE = 1024
WINDOWS_PER_BATCH = 2**15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

RANGES_TYPE = "array<struct<start: bigint, end: bigint>>"
PIECE_KEY_COLUMNS = ["anchor", "digest"]


def find_duplicate_substrings(
    docs: DataFrame,
    length: int = MIN_DUPLICATE_BYTES,
    crowded_bytes: int = HOT_ANCHOR_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, maximal ``removed`` byte ranges and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also
    occurs elsewhere, in the same document or another. All occurrences are removed, so duplicate
    rows lose their entire text if it is long enough. Matches never cross document boundaries.
    Null text is treated as empty.
    """
    ranges_df = _add_removed_ranges(
        wrap_with_join_key(docs.select("doc_id", "text")), length, crowded_bytes
    )
    text = coalesce(col("row.text").cast("binary"), lit(b""))
    remaining_bytes = coalesce(_strip_removed_ranges(as_text=False), text)
    return ranges_df.select(
        expr("bigint(row.doc_id) AS doc_id"), "removed", remaining_bytes.alias("kept")
    )


def remove_repeats(docs: DataFrame, length: int = MIN_DUPLICATE_BYTES) -> DataFrame:
    """Remove the byte ranges found by ``find_duplicate_substrings`` from each document.

    Partially removed characters are dropped, as are documents whose entire text is removed.
    Null and empty texts are left unchanged.
    """
    stripped_df = _add_removed_ranges(
        wrap_with_join_key(docs), length, HOT_ANCHOR_BYTES
    ).withColumn("kept", _strip_removed_ranges(as_text=True))
    is_fully_removed = (
        "get(removed.end, 0) - get(removed.start, 0) = octet_length(row.text)"
    )
    return unwrap_with_text(
        stripped_df.filter(f"({is_fully_removed}) IS NOT TRUE"), col("kept")
    )


def _add_removed_ranges(
    keyed_docs: DataFrame, length: int, crowded_bytes: int
) -> DataFrame:
    eligible_docs = keyed_docs.filter(f"octet_length(row.text) >= {length}")
    texts = repartition_if_small(
        eligible_docs.selectExpr(
            *DOC_KEY_COLUMNS, "1L AS copies", "binary(row.text) AS text"
        )
    )
    anchor_lengths = sorted(
        {max(1, round(ratio * length)) for ratio in ANCHOR_LENGTH_RATIOS}
    )
    duplicate_ranges = _find_duplicate_ranges(
        texts, length, anchor_lengths, crowded_bytes
    )
    joined_df = keyed_docs.join(
        duplicate_ranges.select(*DOC_KEY_COLUMNS, "removed"), DOC_KEY_COLUMNS, "left"
    )
    return joined_df.withColumn(
        "removed", coalesce("removed", array().cast(RANGES_TYPE))
    )


def _find_duplicate_ranges(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], crowded_bytes: int
) -> DataFrame:
    """Return the key, ``copies`` and ``removed`` ranges of each text with duplicate substrings."""
    scratch = create_scratch_folder(texts.sparkSession)
    locations = materialize(
        _locate_shared_anchors(texts, length, anchor_lengths[0]), scratch
    )
    pieces = materialize(_extract_distinct_pieces(texts, locations), scratch)
    anchor_sizes = pieces.groupBy("anchor").agg(
        F.sum("size").alias("bytes"), count("*").alias("n")
    )
    hot_anchors = materialize(
        anchor_sizes.filter(f"bytes > {crowded_bytes} AND n > 1"), scratch
    )

    if len(anchor_lengths) > 1 and hot_anchors.count():
        pieces = join_skewed_groups(pieces, hot_anchors, ["anchor"], "n", "left")
        hot_pieces = pieces.filter("n IS NOT NULL").select(
            *PIECE_KEY_COLUMNS, "copies", "text"
        )
        hot_pieces = materialize(hot_pieces.toDF(*texts.columns), scratch)
        piece_ranges = _suffix_sort_pieces(pieces.filter("n IS NULL"), length).union(
            _find_duplicate_ranges(
                hot_pieces, length, anchor_lengths[1:], crowded_bytes
            )
        )
    else:
        piece_ranges = _suffix_sort_pieces(pieces, length)

    piece_ranges = materialize(
        piece_ranges.withColumnRenamed("copies", "uses"), scratch
    )
    ranges = (
        join_skewed_groups(locations, piece_ranges, PIECE_KEY_COLUMNS, "uses")
        .selectExpr(*DOC_KEY_COLUMNS, "copies", "start AS shift", "inline(removed)")
        .selectExpr(
            *DOC_KEY_COLUMNS, "copies", "start + shift AS start", "end + shift AS end"
        )
    )
    merged_ranges = materialize(_merge_ranges(ranges))
    scratch.discard()
    return merged_ranges


def _locate_shared_anchors(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the locations of pieces whose anchor occurs more than once.

    Within a slice of texts, one representative piece per anchor is counted with those of other
    slices, and the rest are salted to avoid skew. Sorting keeps the choice of representative
    deterministic across task retries.
    """
    locations = map_batches(
        texts.sortWithinPartitions(*DOC_KEY_COLUMNS),
        partial(_find_pieces, length=length, anchor_length=anchor_length),
        "owner bigint, check bigint, copies bigint, start int, size int,"
        " anchor bigint, digest bigint, shared boolean, follows boolean",
    )
    salt = when(col("follows"), F.hash(*DOC_KEY_COLUMNS, "start")).otherwise(0)
    has_match = count("*").over(Window.partitionBy("anchor", salt)) > 1
    return (
        locations.withColumn("met", has_match)
        .filter("shared OR met")
        .drop("shared", "follows", "met")
    )


def _extract_distinct_pieces(texts: DataFrame, locations: DataFrame) -> DataFrame:
    pieces_by_text = (
        locations.groupBy(*PIECE_KEY_COLUMNS)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*DOC_KEY_COLUMNS, "start", "size")).alias("at"),
        )
        .groupBy("at.owner", "at.check")
        .agg(
            collect_list(
                struct(*PIECE_KEY_COLUMNS, "copies", "at.start", "at.size")
            ).alias("pieces")
        )
    )

    def extract_pieces(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_text_batches(batches, "text"):
            source_texts = batch["text"].to_pylist()
            row_indices = np.asarray(pc.list_parent_indices(batch["pieces"])).tolist()
            *passthrough_columns, starts, sizes = map(
                np.asarray, pc.list_flatten(batch["pieces"]).flatten()
            )
            bounds = zip(row_indices, starts.tolist(), (starts + sizes).tolist())
            yield *passthrough_columns, sizes, [
                source_texts[row][start:end] for row, start, end in bounds
            ]

    source_df = (
        texts.select(*DOC_KEY_COLUMNS, "text")
        .join(pieces_by_text, DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    schema = "anchor bigint, digest bigint, copies bigint, size int, text binary"
    return map_batches(source_df, extract_pieces, schema)


def _suffix_sort_pieces(pieces: DataFrame, length: int) -> DataFrame:
    def find_partition_duplicates(batches: Batches) -> Iterator[Sequence]:
        for batch in rebatch_by_group(batches, ["anchor"]):
            group_starts = np.flatnonzero(flag_run_starts(np.asarray(batch["anchor"])))
            bounds = np.append(group_starts, len(batch))
            group_sizes = np.add.reduceat(
                np.asarray(pc.binary_length(batch["text"])), group_starts
            )
            for group_slice in slice_by_weight(group_sizes, SLICE_BYTES):
                yield _find_duplicate_windows(
                    batch[bounds[group_slice.start] : bounds[group_slice.stop]], length
                )

    partitioned_df = pieces.select(*PIECE_KEY_COLUMNS, "copies", "text").repartition(
        "anchor"
    )
    schema = f"anchor bigint, digest bigint, copies bigint, removed {RANGES_TYPE}"
    return map_batches(
        partitioned_df.sortWithinPartitions("anchor"), find_partition_duplicates, schema
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges. A text has at most one range per byte."""
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.distinct()
        .withColumn("opens", coalesce(col("start") > previous_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*DOC_KEY_COLUMNS, "copies", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy(*DOC_KEY_COLUMNS, "copies")
        .agg(sort_array(collect_list("range")).alias("removed"))
    )


def _strip_removed_ranges(as_text: bool) -> Column:
    """Return ``row.text`` without its ``removed`` ranges, or null if there are no ranges."""

    def strip_text(text: bytes, removed: list[dict]) -> bytes | str:
        starts = [0, *(r["end"] for r in removed)]
        ends = [*(r["start"] for r in removed), None]
        parts = (text[start:end] for start, end in zip(starts, ends))
        return (
            "".join(p.decode(errors="ignore") for p in parts)
            if as_text
            else b"".join(parts)
        )

    def strip_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), ranges.to_pylist())
        stripped_texts = [text and strip_text(text, removed) for text, removed in pairs]
        return pa.array(stripped_texts, pa.string() if as_text else pa.binary())

    affected_text = when(size("removed") > 0, col("row.text").cast("binary"))
    return arrow_udf(strip_batch, "string" if as_text else "binary")(
        affected_text, "removed"
    )


def _find_pieces(
    batches: Batches, length: int, anchor_length: int
) -> Iterator[Sequence]:
    for batch in slice_text_batches(batches, "text"):
        data, offsets = flatten_to_bytes(batch["text"])
        pieces_by_range = [
            _find_pieces_in_range(range_start, data, offsets, length, anchor_length)
            for range_start in range(0, len(data) - length + 1, WINDOWS_PER_BATCH)
        ]
        starts, sizes, anchors, is_repeated = map(np.concatenate, zip(*pieces_by_range))
        view, bounds = data.data, zip(starts.tolist(), (starts + sizes).tolist())
        digests = np.array(
            [xxh3_64_intdigest(view[start:end]) for start, end in bounds], np.uint64
        )
        _, first_indices, anchor_ids, counts = np.unique(anchors, True, True, True)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        source_rows = batch.select([*DOC_KEY_COLUMNS, "copies"]).take(row_indices)
        is_shared = (
            is_repeated
            | (counts[anchor_ids] > 1)
            | (np.asarray(source_rows["copies"]) > 1)
        )
        needs_salt = first_indices[anchor_ids] != np.arange(len(anchor_ids))
        hashes = anchors.view(np.int64), digests.view(np.int64)
        yield *source_rows.columns, starts - offsets[
            row_indices
        ], sizes, *hashes, is_shared, needs_salt


def _find_pieces_in_range(
    range_start: int,
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return each piece's start, size and anchor, and whether the anchor repeats in the range."""
    hashes = _hash_substrings(
        data[range_start : range_start + WINDOWS_PER_BATCH + length - 1], anchor_length
    )
    anchors = _combine_by_doubling(hashes, 1, length - anchor_length + 1, np.minimum)
    is_piece_start = flag_run_starts(anchors)
    # Also split pieces at the start of each text and where windows begin to cross its end.
    split_points = np.append(offsets, offsets - length + 1) - range_start
    is_piece_start[
        split_points[(split_points >= 0) & (split_points < len(is_piece_start))]
    ] = True
    starts = np.flatnonzero(is_piece_start)
    n_parts = -(-np.diff(starts, append=len(is_piece_start)) // WINDOWS_PER_PIECE)
    starts = np.repeat(starts, n_parts) + segment_positions(n_parts) * WINDOWS_PER_PIECE
    sizes = np.diff(starts, append=len(is_piece_start)) + length - 1
    in_bounds = (
        range_start + starts + sizes
        <= offsets[np.searchsorted(offsets, range_start + starts, "right")]
    )
    starts, sizes, anchors = (
        starts[in_bounds],
        sizes[in_bounds],
        anchors[starts[in_bounds]],
    )
    candidate_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
    is_repeated = (
        np.searchsorted(candidate_hashes, anchors, "right")
        - np.searchsorted(candidate_hashes, anchors)
        > 1
    )
    return range_start + starts, sizes, anchors, is_repeated


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        mixed = left * HASH_MULTIPLIER
        mixed ^= mixed >> 32
        mixed *= HASH_MULTIPLIER
        mixed += right
        return mixed

    width = min(length, 8)
    words = sliding_uint64_view(np.pad(data, (0, 8 - width))) & np.uint64(
        256**width - 1
    )
    return _combine_by_doubling(combine_hashes(words, 0), width, length, combine_hashes)


def _combine_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by doubling."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_duplicate_windows(pieces: pa.Table, length: int) -> Sequence:
    """Return the pieces containing duplicate windows and the byte ranges those windows cover."""
    data, offsets = flatten_to_bytes(pieces["text"])
    n_windows = np.diff(offsets) - length + 1
    starts = np.repeat(offsets[:-1], n_windows) + segment_positions(n_windows)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[starts] = np.repeat(np.asarray(pieces["copies"]) > 1, n_windows)

    sorter = SuffixSorter(data)
    previous_suffix = starts[:0]
    for bucket in sorter.buckets(starts):
        suffixes = np.append(previous_suffix, bucket)
        match_indices = sorter.agree(suffixes[:-1], suffixes[1:], length)
        is_duplicate[suffixes[match_indices]] = is_duplicate[
            suffixes[match_indices + 1]
        ] = True
        previous_suffix = suffixes[-1:]

    is_run_start = flag_run_starts(is_duplicate)
    is_run_start[offsets[:-1]] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(data))
    range_starts = bounds[:-1][is_duplicate[is_run_start]]
    range_ends = bounds[1:][is_duplicate[is_run_start]] + length - 1
    row_indices = np.searchsorted(offsets, range_starts, "right") - 1
    ranges = pa.StructArray.from_arrays(
        [range_starts, range_ends] - offsets[row_indices], ["start", "end"]
    )
    affected_rows, list_starts = np.unique(row_indices, return_index=True)
    affected_pieces = pieces.select([*PIECE_KEY_COLUMNS, "copies"]).take(affected_rows)
    return *affected_pieces.columns, to_list_array(
        ranges, np.append(list_starts, len(row_indices))
    )
