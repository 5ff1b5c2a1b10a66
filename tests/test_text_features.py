"""Text feature extraction, checked against plain Python references. All texts are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import chain, pairwise

import pyarrow as pa
import pytest

from moodmill.functions.text import clean_text
from moodmill.operators import terms
from moodmill.operators.sampling import assign_stratified_splits
from moodmill.plans.posts import features
from moodmill.session import override_settings
from tests.test_text import make_texts_df


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(41)
    words = ["Calm", "calm", "lake", "心情", "a\tb", "é", "", *"uvwxyz"]
    return [None, "", " ", *(" ".join(rng.choices(words, k=n % 9)) for n in range(60))]


def extract_terms(text, include_bigrams):
    tokens = list(filter(None, (text or "").lower().split(" ")))
    return tokens + [" ".join(bigram) for bigram in pairwise(tokens) if include_bigrams]


@pytest.mark.parametrize(
    "pairs, batch_rows", [(True, "1"), (True, "1000"), (False, "1000")]
)
def test_vocabulary_and_tfidf_weights_match_reference(spark, texts, pairs, batch_rows):
    doc_term_counts = [Counter(extract_terms(text, pairs)) for text in texts]
    corpus_freq = sum(doc_term_counts, Counter())
    doc_freq = Counter(chain(*doc_term_counts))
    top_terms = sorted(
        sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[:30]
    )
    idf = [math.log((1 + len(texts)) / (1 + doc_freq[term])) + 1 for term in top_terms]
    documents_df = make_texts_df(spark, texts)
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        vocabulary = terms.Vocabulary.fit(documents_df, "text", 30, pairs)
        rows = vocabulary.weigh(documents_df, "text", first_index=6).collect()
    assert vocabulary.terms == top_terms and vocabulary.idf == pytest.approx(idf)
    for row, term_counts in zip(sorted(rows), doc_term_counts, strict=True):
        term_indices = [
            index for index, term in enumerate(top_terms) if term in term_counts
        ]
        tfidf = [term_counts[top_terms[index]] * idf[index] for index in term_indices]
        assert row.indices == [index + 6 for index in term_indices]
        assert row.term_counts == [
            term_counts[top_terms[index]] for index in term_indices
        ]
        assert row.weights == pytest.approx(
            [value / math.hypot(*tfidf) for value in tfidf]
        )


def test_null_and_blank_texts_produce_empty_vectors(spark):
    documents_df = make_texts_df(spark, [None, "  "])
    vocabulary = terms.Vocabulary.fit(documents_df, "text", 30)
    vectors_df = vocabulary.weigh(documents_df, "text").select(*terms.VECTOR_FIELDS)
    assert vocabulary.terms == [] and vectors_df.collect() == [([], [], [])] * 2


def test_texts_are_chunked_by_byte_size(monkeypatch):
    monkeypatch.setattr(terms, "PORTION_BYTES", 5)
    chunks = terms._chunk_texts(pa.array(["ab", "cde", "f", "a longer text", "", "g"]))
    expected = [["ab", "cde"], ["f"], ["a longer text"], ["", "g"]]
    assert [chunk.to_pylist() for chunk in chunks] == expected


def test_vocabulary_plan_does_not_explode_terms(spark, odd_data, capsys):
    features.tfidf_vocabulary(spark, odd_data).explain()
    assert "Generate" not in capsys.readouterr().out


def test_clean_text_matches_reference(spark):
    def reference_clean_text(text):
        normalized = " ".join(re.sub(r"[^a-zA-Z0-9\s一-龥]", "", text).split())
        return re.sub(r"(.)\1\1+", r"\1", re.sub("(http|www)[^ ]+", "", normalized))

    rng = random.Random(42)
    fragments = ["http", "www", *"wwaZ0   \n\r\t\x85\xa0　.'é一龥😀"]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(2000)] + [
        "a一\n" * 50_000
    ]
    actual = dict(
        make_texts_df(spark, texts).select("text", clean_text("text")).collect()
    )
    assert actual == {text: reference_clean_text(text) for text in texts}
