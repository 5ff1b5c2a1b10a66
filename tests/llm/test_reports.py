"""Test the full-table reports and the corpus pipeline on a small synthetic dataset."""

import hashlib
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodmill.llm import reports
from moodmill.llm.chunks import get_tokenizer_path
from moodmill.llm.tasks import materialize
from moodmill.operators.staging import literal_table
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    corpus,
    make_documents_df,
    make_embeddings_df,
    sort_rows,
    reference_simhash,
    make_text,
    make_toxic_text,
    collect_sorted_tuples,
)
from tests.support import collect_by_key

REPEATED_PASSAGE = make_text(500, 60)
# The email address and token are synthetic test data.
SENSITIVE_TEXT = "né kim@example.com token=0123456789abcdef"
INJECTED_ROWS = [
    (501, make_toxic_text(501, 200)),
    (502, make_text(502, 3000)),
    (503, make_text(502, 3000) + " more"),
    (504, f"first<{REPEATED_PASSAGE}>one"),
    (505, f"second[{REPEATED_PASSAGE}]two"),
    (506, SENSITIVE_TEXT),
]
ROWS = [*corpus(range(240)), *INJECTED_ROWS, *EDGE_CASE_ROWS]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    vectors = [(0, [1.0, 0.0], 1), (1, [4.0, 4.0], 1), (2, [3.0, 0.0], 1)]
    tables = {
        "documents": make_documents_df(spark, ROWS),
        "labels": literal_table(
            spark, [(n, int(n % 6 == 0)) for n in range(240)], LABELS_SCHEMA
        ),
        "embeddings": make_embeddings_df(spark, vectors),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def collect_by_document(report_df) -> dict:
    rows = collect_sorted_tuples(report_df)
    assert sort_rows(row[:1] for row in rows) == sort_rows(row[:1] for row in ROWS)
    return {row[0]: dict(zip(report_df.columns[1:], row[1:])) for row in rows}


def test_span_reports_return_counts_and_code_point_offsets(spark, data_dir):
    spans = "assign:19:41,hex:25:41"
    secrets = collect_by_document(reports.report_secrets(spark, data_dir))
    counts = {"n_assign": 1, "n_access": 0, "n_hex": 1}
    assert secrets[506] == counts | {"base_sha256": sha256(spans), "spans": spans}
    assert secrets[9001]["base_sha256"] == sha256("")
    pii_row = collect_by_document(reports.report_pii(spark, data_dir))[506]
    counts = {"n_email": 1, "n_ip": 0, "n_card": 0, "n_phone": 0}
    assert pii_row == counts | {
        "base_sha256": sha256("email:3:18"),
        "spans": "email:3:18",
    }


def test_bpe_round_trip_report_hashes_token_ids_and_decoded_text(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(reports.WORD_TOKENIZER))
    actual = collect_by_document(reports.report_bpe_round_trip(spark, data_dir))
    for doc_id, text in ROWS:
        token_ids = tokenizer.encode(text or "").ids
        digests = sha256(" ".join(map(str, token_ids))), sha256(
            tokenizer.decode(token_ids)
        )
        assert tuple(actual[doc_id].values()) == (len(token_ids), *digests)


def test_duplicate_reports(spark, data_dir):
    groups = collect_by_document(reports.report_near_duplicate_texts(spark, data_dir))
    assert all(
        groups[doc_id]["fingerprint"] == f"{reference_simhash(text or ''):016x}"
        for doc_id, text in ROWS
    )
    assert groups[503]["component_id"] == 502
    dedup_stats = collect_by_document(
        reports.report_duplicate_substrings(spark, data_dir)
    )
    passage_bytes = len(REPEATED_PASSAGE.encode())
    assert tuple(dedup_stats[504].values()) == (
        passage_bytes + 10,
        passage_bytes,
        1,
        sha256("first<>one"),
    )
    assert tuple(dedup_stats[9001].values()) == (0, 0, 0, sha256(""))


def test_held_out_labels_do_not_affect_toxicity_scores(spark, data_dir, tmp_path):
    held_out = {n: zlib.crc32(b"%d" % n) % 4 == 2 for n in range(240)}
    flipped_labels = [(n, int((n % 6 == 0) != held_out[n])) for n in range(240)]
    literal_table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents_df(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    scores = collect_by_document(reports.report_toxicity_scores(spark, data_dir))
    assert scores == collect_by_document(
        reports.report_toxicity_scores(spark, str(tmp_path))
    )
    assert {n: scores[n]["held_out"] for n in held_out} == held_out
    assert (scores[501]["predicted"], scores[502]["predicted"]) == (1, 0)


def test_language_model_trains_on_90_percent_split(spark, data_dir):
    scores = collect_by_document(reports.report_language_model_scores(spark, data_dir))
    is_train = {
        doc_id: doc_id is None or zlib.crc32(b"%d" % doc_id) % 10 != 0
        for doc_id, _ in ROWS
    }
    n_tokens = sum(
        len((text or "").encode().split()) + 1
        for doc_id, text in ROWS
        if is_train[doc_id]
    )
    assert {doc_id: not row["held_out"] for doc_id, row in scores.items()} == is_train
    assert {row["train_tokens"] for row in scores.values()} == {n_tokens}


def test_vector_reports(spark, data_dir):
    assert collect_sorted_tuples(reports.report_nearest_neighbors(spark, data_dir)) == [
        (0, 1, 2, 2.0),
        (0, 2, 1, 5.0),
    ]
    groups = collect_sorted_tuples(
        reports.report_near_duplicate_vectors(spark, data_dir)
    )
    assert groups == [(0, 1, 0, True), (1, 0, 1, True), (2, 1, 0, False)]


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    docs_df = reports.read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, apply_stage in cleaning_stages:
        docs_df = materialize(apply_stage(spark, docs_df, data_dir))
    dropped_ids = {*range(0, 240, 6), 501, 503, 9002, 9003}
    expected = {doc_id: text for doc_id, text in ROWS if doc_id not in dropped_ids}
    expected |= {504: "first<>one", 505: "second[]two"}
    expected[506] = SENSITIVE_TEXT.replace("kim@example.com", "<EMAIL>")
    assert collect_sorted_tuples(docs_df) == collect_sorted_tuples(
        make_documents_df(spark, expected.items())
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(reports.BYTE_TOKENIZER))
    first_chunks = collect_by_key(
        pack(spark, docs_df, data_dir).filter("start = 0"), "doc_id"
    )
    for doc_id, text in expected.items():
        token_ids, chunk = [*tokenizer.encode(text or "").ids, 1], first_chunks[doc_id]
        checksum = zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in token_ids[:2048])
        )
        assert (chunk["doc_tokens"], chunk["ids_crc32"]) == (len(token_ids), checksum)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    literal_table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
