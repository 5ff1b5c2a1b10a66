"""Test the toxicity classifier on held-out text. All insults are synthetic test data."""

import numpy as np
import pytest

from moodmill.llm.toxicity import (
    CompressionDictionaries,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from moodmill.operators.staging import literal_table
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    corpus,
    make_documents_df,
    make_text,
    make_toxic_text,
    collect_sorted_tuples,
)
from tests.support import roc_auc


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    # Flip 2% of the labels, and add some that are null, duplicated, out of range or have no text.
    labels = [(n, int((n % 6 == 0) != (n % 50 == 7))) for n in range(700)]
    labels += [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 5),
        (9001, 1),
        (9002, 0),
        (9005, 0),
        (123456, 1),
    ]
    docs_df = make_documents_df(spark, [*corpus(range(700)), *EDGE_CASE_ROWS])
    return train_toxicity(
        docs_df, literal_table(spark, labels, LABELS_SCHEMA), max_examples=600
    )


def test_classifies_held_out_documents(spark, model):
    held_out_df = make_documents_df(spark, corpus(range(1000, 1600)))
    scores = dict(collect_sorted_tuples(score_toxicity(held_out_df, model)))
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        np.mean([score >= 0.3 for doc_id, score in scores.items() if doc_id % 6 == 0])
        >= 0.97
    )
    assert (
        np.mean([score >= 0.3 for doc_id, score in scores.items() if doc_id % 6])
        <= 0.01
    )


def test_drops_long_document_with_toxic_suffix_and_keeps_edge_case_rows(spark, model):
    clean_rows = [(1, make_text(1, 40_000)), *EDGE_CASE_ROWS]
    docs_df = make_documents_df(
        spark, [*clean_rows, (2, f"{make_text(2, 40_000)} {make_toxic_text(3, 400)}")]
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == collect_sorted_tuples(
        make_documents_df(spark, clean_rows)
    )
    scores = dict(collect_sorted_tuples(score_toxicity(docs_df, model)))
    assert scores[9001] == scores[9002] == 0


def test_learns_from_shared_vocabulary_with_noisy_labels(spark):
    docs_df = make_documents_df(
        spark,
        [(n, (make_toxic_text if n % 2 else make_text)(n, 80)) for n in range(400)],
    )
    noisy_labels = [(n, int(n % 2 != (n % 7 == 0))) for n in range(300)]
    model = train_toxicity(docs_df, literal_table(spark, noisy_labels, LABELS_SCHEMA))
    doc_ids, scores = zip(
        *collect_sorted_tuples(score_toxicity(docs_df.filter("doc_id >= 300"), model))
    )
    assert roc_auc(np.mod(doc_ids, 2), scores) >= 0.98


def test_substring_in_both_dictionaries_has_no_compression_gain():
    texts = [b"what a dimwaddle you are", b"the ducks waddle past", b""]
    for clean_dictionary, expected in [(b"", [1, 1, 0]), (b"waddle  ", [1, 0, 0])]:
        features = CompressionDictionaries(b"  dimwaddle  ", clean_dictionary).evidence(
            texts, [3]
        )
        assert np.expm1(features[:, 0, 0]).round().tolist() == expected


@pytest.mark.parametrize("n_documents, n_labels", [(0, 0), (30, 30)])
def test_keeps_all_documents_without_toxic_training_examples(
    spark, n_documents, n_labels
):
    docs_df = make_documents_df(spark, corpus(range(n_documents)))
    model = train_toxicity(
        docs_df, literal_table(spark, [(n, 0) for n in range(n_labels)], LABELS_SCHEMA)
    )
    assert drop_toxic(docs_df, model).count() == n_documents
