"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import itertools
import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from moodmill.llm import chunks
from moodmill.llm.bpe import BytePairCodec, MergeRules, TrieVocabulary, WordTrie
from moodmill.llm.chunks import ChunkCache, get_tokenizer_path
from moodmill.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from moodmill.operators.staging import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    make_text,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_and_decoded_text_match_reference(spark, name):
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    latin_text = " ".join(f"a{chr(code)}b {chr(code)}" for code in range(0x250))
    texts = [
        *make_edge_case_texts(1500),
        latin_text,
        make_text(1, 30_000),
        "a" * 20_001,
        "ab" * 5000 + " x",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded = [(doc_id, reference.encode(text or "").ids) for doc_id, text in rows]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    codec = BytePairCodec(spark, get_tokenizer_path(name))
    assert collect_sorted_tuples(
        codec.round_trip(make_documents_df(spark, rows))
    ) == sort_rows(expected)
    assert codec.round_trip(make_documents_df(spark, [])).count() == 0


def test_byte_level_codec_round_trips_text_and_skips_unknown_ids(spark):
    codec = BytePairCodec(spark, get_tokenizer_path(BYTE_TOKENIZER))
    docs_df = make_documents_df(
        spark, [*enumerate(make_edge_case_texts(50)), *EDGE_CASE_ROWS]
    )
    pairs = collect_sorted_tuples(
        docs_df.select("text", codec.decode(codec.encode("text")))
    )
    assert all((text or "") == decoded for text, decoded in pairs)
    edge_cases_df = literal_table(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert collect_sorted_tuples(edge_cases_df.select(codec.decode("ids"))) == [
        ("",),
        ("",),
        ("ab",),
    ]


def test_trie_stores_shared_prefix_as_single_path():
    trie = WordTrie(pa.array(["tend", "tea", "ten", "to", "t"]))
    nodes = [(word[:depth], ends_word) for word, depth, ends_word in trie.depth_first()]
    assert nodes == [
        ("t", True),
        ("t", False),
        ("te", False),
        ("tea", True),
        ("ten", True),
        ("ten", False),
        ("tend", True),
        ("to", True),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_rules_match_reference_on_all_short_words(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 6:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(word)
        for size in range(1, 9)
        for word in itertools.product("ab", repeat=size)
    ]
    encoded = MergeRules(
        {"type": "BPE", "vocab": vocab, "merges": merges}
    ).encode_words(pa.array(words))
    reference = models.BPE(vocab, merges)
    assert encoded.to_pylist() == [
        [token.id for token in reference.tokenize(w)] for w in words
    ]


def test_full_cache_resets_without_changing_token_ids(spark, monkeypatch):
    vocabulary = TrieVocabulary.share(spark, get_tokenizer_path(BYTE_TOKENIZER))
    texts = [pa.array([make_text(seed, 200)]) for seed in range(4)]
    expected = [ChunkCache(vocabulary).encode(text) for text in texts]
    monkeypatch.setattr(chunks, "MEMO_BYTES", 5000)
    assert list(map(ChunkCache(vocabulary).encode, texts)) == expected


def test_custom_pre_tokenizer_falls_back_to_unchunked_text(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER)).to_str()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    texts = make_edge_case_texts(100)
    reference = Tokenizer.from_file(str(path))
    ids = ChunkCache(TrieVocabulary.share(spark, str(path))).encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text).ids for text in texts]
