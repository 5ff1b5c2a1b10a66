"""Tests for splitting documents into pieces, packing them and assembling sequences."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodmill.llm.chunks import get_tokenizer_path
from moodmill.llm.packing import (
    assemble_sequences,
    assign_to_sequences,
    tokenize_and_split,
    pack_pieces,
)
from moodmill.llm.reports import BYTE_TOKENIZER
from moodmill.operators.staging import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    make_text,
    collect_sorted_tuples,
)
from tests.support import collect_by_key, collect_rows


def test_sequences_contain_every_document_token_exactly_once(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    capacity = 96
    texts = [
        *(make_text(n, n % 70) for n in range(200)),
        *make_edge_case_texts(200),
        make_text(0, 9000),
        " a" * 95,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_file(path)
    pieces_df = tokenize_and_split(make_documents_df(spark, rows), path, capacity)
    packed_df = pack_pieces(pieces_df, capacity, pool_sequences=200)
    sequences = collect_by_key(
        assemble_sequences(packed_df, capacity, pad_id=7), "sequence_id"
    )

    actual, token_counts = [], defaultdict(int)
    for piece in sorted(collect_rows(packed_df), key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ]
        piece_key = piece["doc_id"], piece["doc_tokens"], piece["start"]
        actual.append((*piece_key, ids[: piece["length"]].tolist()))
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(ids), start, ids[start : start + capacity])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), capacity)
    )
    assert sum(token_counts.values()) > 0.97 * capacity * len(token_counts)
    for sequence_id, n_tokens in token_counts.items():
        padding = np.frombuffer(sequences[sequence_id]["ids"], "<u4")[
            n_tokens:
        ].tolist()
        assert padding == (
            [] if n_tokens.bit_count() == 1 else [7] * (capacity - n_tokens)
        )
        assert sum(sequences[sequence_id]["piece_lengths"]) == n_tokens <= capacity


def test_assigns_piece_to_lowest_cost_sequence_with_capacity_not_emptiest():
    sequences, offsets = assign_to_sequences(
        [7, 4, 4, 2, 2], capacity=10, break_even_tokens=1
    )
    assert sequences.tolist() == [0, 1, 1, 1, 0]
    assert offsets.tolist() == [0, 0, 4, 8, 7]


def test_pieces_that_do_not_fit_start_new_sequences():
    assert assign_to_sequences([4, 4, 4, 4, 4], 10, 100)[0].tolist() == [0, 1, 0, 1, 2]
    with pytest.raises(ValueError):
        assign_to_sequences([11], 10, 100)


def test_cost_aware_packing_balances_costs_better_than_token_count_packing():
    rng = random.Random(1)
    lengths = sorted(
        (int(rng.expovariate(1 / 90)) % 700 + 1 for _ in range(3000)), reverse=True
    )
    costs = [length + length**2 / 64 for length in lengths]
    by_cost, by_tokens = (
        np.bincount(assign_to_sequences(lengths, 2048, c)[0], costs) for c in (64, 1e12)
    )
    assert by_cost[:-1].std() < by_tokens[:-1].std()


def test_packing_is_partition_independent_and_spreads_hot_key_across_pools(spark):
    schema = "doc_id bigint, start bigint, length bigint, pool string, offset string"
    pieces_df = literal_table(
        spark, [(n, 0, n % 9 + 1, "mine", "old") for n in range(300)], schema
    )
    plans = [
        collect_sorted_tuples(pack_pieces(df, 16, 8, 20))
        for df in (pieces_df, pieces_df.repartition(3))
    ]
    assert plans[0] == plans[1] and {row[3] for row in plans[0]} == {"mine"}
    hot_key_df = pack_pieces(
        literal_table(spark, [(None, 0, 8, "", "")] * 400, schema), 16, 8, 20
    )
    pool_sizes = np.bincount(
        [row["sequence_id"] >> 32 for row in collect_rows(hot_key_df)]
    )
    assert pool_sizes.sum() == 400 and pool_sizes.max() < 80


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, []), get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert assemble_sequences(pack_pieces(pieces_df)).count() == 0
