"""Pack documents into training sequences with balanced compute cost and little padding.

Attention does not cross document boundaries, so training on a piece of ``n`` tokens costs about
``n + n * n / c``, where ``c`` is the length at which attention costs as much as the rest of the
model. Pieces are hash-partitioned into pools of bounded size. Within a pool they are assigned
greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from moodmill.llm.arrays import to_binary_array, lengths_to_offsets, segment_positions
from moodmill.llm.chunks import ChunkCache, Vocabulary
from moodmill.llm.documents import select_id_and_text
from moodmill.llm.tasks import (
    Batches,
    map_batches,
    materialize,
    slice_text_batches,
    to_utf8_bytes,
)
from moodmill.operators.skew import find_hot_keys
from moodmill.session import ship_library

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
# 12 * hidden size, for a model with a hidden size of 1,024.
BREAK_EVEN_TOKENS = 12_288
POOL_SEQUENCES = 2048
ID_BYTES = 4


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full document, append ``eos_id``, and split every ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text yields one
    piece containing only the EOS token. Duplicate rows are treated as separate documents.
    """
    cache = ChunkCache(Vocabulary.share(docs.sparkSession, tokenizer_file))

    def tokenize_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_text_batches(batches, "text"):
            encoded = cache.encode(batch["text"])
            offsets = np.asarray(encoded.offsets)
            token_ids = np.insert(
                np.asarray(encoded.values), offsets[1:], eos_id
            ).astype("<u4")
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            starts = segment_positions(n_pieces) * capacity
            lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
            piece_bytes = to_binary_array(
                token_ids.view(np.uint8), lengths_to_offsets(lengths * ID_BYTES)
            )
            yield batch["doc_id"].take(doc_idx), starts, lengths, doc_tokens[
                doc_idx
            ], piece_bytes

    texts = select_id_and_text(docs).withColumn("text", to_utf8_bytes("text"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(texts, tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    break_even_tokens: float = BREAK_EVEN_TOKENS,
    pool_sequences: int = POOL_SEQUENCES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Every piece is assigned exactly once. Existing columns with these two names are replaced and
    all others are preserved. Length ties are broken by ``doc_id`` and ``start``, and cost ties by
    sequence id. Each pool fills about ``pool_sequences`` sequences. Sequence ids are not
    consecutive.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    n_tokens = pieces.agg(F.sum("length")).first()[0] or 1
    hash_keys = [col("doc_id"), col("start")]
    if find_hot_keys(pieces, ["doc_id", "start"], pool_sequences) is not None:
        hash_keys.append(monotonically_increasing_id())
    pool_id = pmod(
        xxhash64(*hash_keys), lit(math.ceil(n_tokens / (capacity * pool_sequences)))
    )
    pooled = pieces.select(pool_id.alias("pool"), struct("*").alias("piece"))

    def pack_pool(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        sorted_pieces = pa.Table.from_struct_array(table["piece"]).sort_by(sort_keys)
        sequence_ids, offsets = assign_to_sequences(
            sorted_pieces["length"].to_pylist(), capacity, break_even_tokens
        )
        base_id = table["pool"][0].as_py() << 32
        columns = [sorted_pieces.to_struct_array(), sequence_ids + base_id, offsets]
        return pa.table(columns, ["piece", "sequence_id", "offset"])

    ship_library(pieces.sparkSession)
    schema = pooled.select("piece").schema.toNullable()
    schema = schema.add("sequence_id", "long").add("offset", "long")
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("piece.*", *schema.names[1:])
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and ``piece_lengths``.

    ``piece_lengths`` defines the attention boundaries. Sequences are padded to ``capacity``
    unless their length is a power of two.
    """
    pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded = rpad(concatenated, (padded_length * ID_BYTES).cast("int"), padding)
    piece_lengths = col("pieces.length").alias("piece_lengths")
    return sequences.select("sequence_id", padded.alias("ids"), piece_lengths)


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, break_even_tokens: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece, given lengths in descending order.

    Each pass allocates a lower bound on the number of sequences needed. Pieces that do not fit
    are deferred to the next pass, so shorter pieces can still fill the gaps in the current one.
    """
    if lengths and not 0 < lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"Pieces must hold 1 to {capacity} tokens.")
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    unassigned, n_allocated = list(enumerate(lengths)), 0
    while unassigned:
        n_long = sum(2 * length > capacity for _, length in unassigned)
        n_new = max(
            n_long, math.ceil(sum(length for _, length in unassigned) / capacity)
        )
        # Min-heaps: sequences that fit the current piece keyed by cost, the rest by tokens used.
        cost_heap = [(0.0, n_allocated + i, 0) for i in range(n_new)]
        usage_heap: list[tuple[int, int, float]] = []
        n_allocated, deferred = n_allocated + n_new, []
        for piece_idx, length in unassigned:
            while usage_heap and usage_heap[0][0] + length <= capacity:
                heapq.heappush(cost_heap, heapq.heappop(usage_heap)[::-1])
            if not cost_heap:
                deferred.append((piece_idx, length))
                continue
            cost, sequence_id, used_tokens = heapq.heappop(cost_heap)
            sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, used_tokens
            cost += length + length * length / break_even_tokens
            heapq.heappush(usage_heap, (used_tokens + length, sequence_id, cost))
        unassigned = deferred
    return sequence_ids, offsets
