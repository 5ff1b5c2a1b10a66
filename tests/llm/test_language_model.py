"""Tests for Elias-Fano sequences, the n-gram trie and scoring against reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from moodmill.llm.elias_fano import EliasFano
from moodmill.llm.language_model import (
    DISCOUNT,
    PRIOR_EXPONENT,
    PRIOR_WEIGHT,
    NgramModel,
    train,
    train_and_score,
)
from moodmill.llm.ngram_trie import NOT_FOUND, Trie, encode_levels, write_trie
from moodmill.llm.word_blocks import encode_varints, decode_varints
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, make_text
from tests.support import collect_by_key, collect_rows

NUMBERS = st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**60)), max_size=200)


class ReferenceModel:
    """Reference implementation of the documented formulas, with exact counts and no quantisation."""

    def __init__(self, texts: list[str]):
        self.words = Counter()
        self.pairs = Counter()
        self.triples = Counter()
        for tokens in map(self.tokens, texts):
            self.words.update(tokens)
            self.pairs.update(zip([b"", *tokens], tokens))
            self.triples.update(zip([b"", *tokens], tokens, tokens[1:]))
        self.followers = Counter(trigram[:2] for trigram in self.triples)
        self.total = self.words.total()

    @staticmethod
    def tokens(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b""]

    def by_word(self, z: bytes) -> float:
        return (self.words[z] + 0.1) / (self.total + 0.1 * (len(self.words) + 1))

    def probability(self, x: bytes | None, y: bytes, z: bytes) -> float:
        prior = 1 + PRIOR_WEIGHT * self.words[y] ** PRIOR_EXPONENT
        bigram_prob = (self.pairs[y, z] + prior * self.by_word(z)) / (
            self.words[y] + prior
        )
        if not self.pairs[x, y]:
            return bigram_prob
        discounted_count = max(self.triples[x, y, z] - DISCOUNT, 0)
        return (
            discounted_count + DISCOUNT * self.followers[x, y] * bigram_prob
        ) / self.pairs[x, y]

    def score(self, text: str | None) -> float:
        tokens = self.tokens(text)
        probabilities = map(
            self.probability, [None, b"", *tokens], [b"", *tokens], tokens
        )
        return sum(map(math.log10, probabilities))


def make_phrases(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(make_text(rng.randrange(150), 4) for _ in range(count))


@given(NUMBERS, NUMBERS)
@settings(deadline=None, database=None)
def test_elias_fano_returns_values_and_successors(values, extra_queries):
    values, queries = np.sort(np.array(values, np.int64)), np.array(
        values + extra_queries, np.int64
    )
    sequence = EliasFano.over(np.frombuffer(EliasFano.encode(values), np.uint8))
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    positions, is_equal = sequence.successor(queries)
    assert positions.tolist() == np.searchsorted(values, queries).tolist()
    assert is_equal.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_bits_per_value_stay_close_to_gap_bit_width():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 10_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 8 + 4


@given(NUMBERS)
@settings(deadline=None, database=None)
def test_varints_round_trip(numbers):
    encoded = encode_varints(np.array(numbers, np.int64))[0].tobytes()
    assert decode_varints(pa.array([encoded])).tolist() == numbers


def test_memory_mapped_trie_opens_zero_copy_and_finds_every_prefix(tmp_path):
    rng = np.random.default_rng(1)
    ngrams = np.unique(rng.integers(0, 30, (3, 900)), axis=1)
    queries = rng.integers(0, 40, (3, 5000))
    write_trie(uri := f"file:{tmp_path}/tries/0.arrow", encode_levels(ngrams))
    bytes_before = pa.total_allocated_bytes()
    trie = Trie.open(uri)
    assert pa.total_allocated_bytes() <= bytes_before
    for depth, actual in enumerate(trie.find(queries), 1):
        node_ids = {
            prefix: n for n, prefix in enumerate(sorted(set(zip(*ngrams[:depth]))))
        }
        assert actual.tolist() == [
            node_ids.get(prefix, NOT_FOUND) for prefix in zip(*queries[:depth])
        ]


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel([make_phrases(seed, 20) for seed in range(20)])
    x, y, *_ = model.tokens(make_phrases(0, 1))
    for context in [(x, y), (y, x), (None, b""), (b"", x), (b"?", b"?")]:
        assert sum(
            model.probability(*context, z) for z in [*model.words, b"?"]
        ) == pytest.approx(1)


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, monkeypatch
):
    monkeypatch.setattr("moodmill.llm.word_blocks.BLOCK_BYTES", 2000)
    texts = [make_phrases(seed, seed % 40) for seed in range(200)] + [
        "unseen Words",
        make_phrases(0, 9000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 10]
    )
    docs_df = make_documents_df(spark, rows)
    scored = collect_rows(
        train_and_score(docs_df, expr("doc_id % 10 != 0"), tokens_per_trie=9000)
    )
    assert Counter(row["doc_id"] for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row["doc_id"]]
        tokens = model.tokens(text)
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), model.total)
        assert row["n_known"] == sum(token in model.words for token in tokens)
        assert row["base_score"] == pytest.approx(
            sum(math.log10(model.by_word(t)) for t in tokens)
        )
        tolerance = 0.03 * len(tokens) ** 0.5 + 0.003 * len(tokens)
        assert row["score"] == pytest.approx(model.score(text), abs=tolerance)
    held_out = [row for row in scored if not row["trains"]]
    assert sum(row["score"] for row in held_out) > 0.5 * sum(
        row["base_score"] for row in held_out
    )


def test_saved_model_scores_training_word_order_higher(spark, tmp_path):
    train(
        make_documents_df(spark, [(n, make_phrases(n, 50)) for n in range(40)]),
        str(tmp_path / "model"),
    )
    fluent_text = make_phrases(777, 30)
    docs_df = make_documents_df(
        spark, [(1, fluent_text), (2, " ".join(reversed(fluent_text.split())))]
    )
    scores = collect_by_key(
        NgramModel.load(spark, str(tmp_path / "model")).score(docs_df), "doc_id"
    )
    assert scores[1]["base_score"] == pytest.approx(scores[2]["base_score"])
    assert scores[1]["score"] > scores[1]["base_score"] > scores[2]["score"]


@pytest.mark.parametrize("rows", [[], [(1, "two words"), (2, None)]])
def test_empty_training_set_leaves_all_tokens_unknown(spark, rows):
    scored = collect_rows(train_and_score(make_documents_df(spark, rows), lit(False)))
    metrics = [
        (r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in scored
    ]
    assert metrics == [(0, 0, 0, 0)] * len(rows)
