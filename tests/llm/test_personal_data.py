"""Test PII rules against regular expressions, and the CRF tagger against brute force and unseen text.

All addresses and numbers are synthetic test data.
"""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm.arrays import flatten_to_bytes
from moodmill.llm.crf import SequenceBatch, ShapeTagger
from moodmill.llm.personal_data import (
    LABELLED_SCHEMA,
    find_pii,
    label_by_rules,
    mask_personal_data,
    train_tagger,
)
from moodmill.operators.staging import literal_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    make_text,
    collect_sorted_tuples,
)


def passes_luhn(digits: str) -> bool:
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(term - 9 * (term > 9) for term in terms) % 10 == 0


def reference_spans(text: str) -> list[dict]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end(), "base": True}
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span["start"])


def make_fake_pii(rng: random.Random) -> str:
    def random_digits(count: int) -> str:
        return "".join(rng.choices("123456789", k=count))

    card_prefix = random_digits(15)
    return rng.choice(
        [
            f"name.{random_digits(2)}@mail{random_digits(1)}.example.com",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            next(
                card_prefix + check_digit
                for check_digit in "0123456789"
                if passes_luhn(card_prefix + check_digit)
            ),
            f"+1 ({random_digits(3)}) 555-{random_digits(4)}",
            f"version {random_digits(1)}.{random_digits(1)}",
        ]
    )


@pytest.fixture(scope="module")
def tagger(spark) -> ShapeTagger:
    rng = random.Random(2)
    texts = [
        f"{make_text(n, 12)} {make_fake_pii(rng)} {make_text(-n, 12)}"
        for n in range(250)
    ]
    return train_tagger(
        label_by_rules(make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    )


def test_base_spans_match_regex_and_tagger_spans_do_not_overlap(spark, tagger):
    fragments = [
        "+1",
        "4111",
        "1111",
        "25",
        "256",
        "007",
        "a",
        "ex.org",
        "1.2.3",
        *"..@@  -()é🙂\n_",
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 50))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111 5", "999.1.1.1.1"]
    rows = [
        *enumerate([*texts, make_text(1, 20_000) + " last@example.com"]),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_sorted_tuples(find_pii(make_documents_df(spark, rows), tagger))
    expected = [(doc_id, reference_spans(text or "")) for doc_id, text in rows]
    assert len({span["kind"] for _, spans in expected for span in spans}) == 4
    base_spans = [
        (doc_id, [span for span in spans if span["base"]]) for doc_id, spans in actual
    ]
    assert sort_rows(base_spans) == sort_rows(expected)
    for _, spans in actual:
        for left, right in itertools.combinations(spans, 2):
            assert left["end"] <= right["start"] or (left["base"] and right["base"])


def test_tagger_masks_unseen_formats_and_preserves_clean_text(spark, tagger):
    cases = {
        "ring né (212) 555-0187 today": "ring né <PHONE> today",
        "or 212-555-0187, please": "or <PHONE>, please",
        "write to kim.7[at]mail2.example.org soon": "write to <EMAIL> soon",
        "both 10.0.0.17 4111111111111111 given": "both <IP> <CARD> given",
        "order 4111111111111112 is no card": "order 4111111111111112 is no card",
        "host 10.0.0.1 and +44 20 7946 0000": "host <IP> and <PHONE>",
    }
    cases |= {
        text: text
        for text in ("in 1999 we had 12 cats", "version 3.14", make_text(9, 500))
    }
    masked_df = mask_personal_data(
        make_documents_df(spark, [*enumerate(cases), *EDGE_CASE_ROWS]), tagger
    )
    expected_df = make_documents_df(
        spark, [*enumerate(cases.values()), *EDGE_CASE_ROWS]
    )
    assert collect_sorted_tuples(masked_df) == collect_sorted_tuples(expected_df)


def test_falls_back_to_rules_without_training_examples(spark):
    empty_df = make_documents_df(spark, [])
    unlabelled_df = literal_table(
        spark, [(None, None), ("", []), ("just 12 words", None)], LABELLED_SCHEMA
    )
    docs_df = make_documents_df(spark, [(1, "a@example.com or 555-0187")])
    for train_df in (label_by_rules(empty_df), unlabelled_df):
        tagger = train_tagger(train_df)
        assert mask_personal_data(docs_df, tagger).first().text == "<EMAIL> or 555-0187"
    assert find_pii(empty_df, tagger).count() == 0
    assert collect_sorted_tuples(
        find_pii(make_documents_df(spark, [(1, None)]), tagger)
    ) == [(1, [])]


def make_random_tagger(batch: SequenceBatch) -> ShapeTagger:
    tagger = ShapeTagger.fit(batch, np.zeros(len(batch.starts), int), n_kinds=1)
    rng = np.random.default_rng(0)
    tagger.weights[:] = rng.normal(size=tagger.weights.shape)
    tagger.moves[:] = rng.normal(size=(3, 3))
    return tagger


def path_scores(
    tagger: ShapeTagger, batch: SequenceBatch, word_indices: range
) -> dict[tuple, float]:
    score_tables = tagger._shape_scores(tagger._features_of(batch))
    emissions = sum(table[shapes] for table, shapes in zip(score_tables, batch.context))
    return {
        path: emissions[word_indices, path].sum()
        + tagger.moves[path[:-1], path[1:]].sum()
        for path in itertools.product(range(3), repeat=len(word_indices))
        if (0, 2) not in itertools.pairwise((0, *path))
    }


LINES = SequenceBatch.of(
    *flatten_to_bytes(pa.array(["Ab 12 x.y 7 (3)\nq@r 99", "", "Z", "1-2 ab 4 Cd"]))
)
LINE_WORDS = [range(5), range(5, 7), range(7, 8), range(8, 12)]


def test_viterbi_finds_highest_scoring_path():
    tagger = make_random_tagger(LINES)
    scores_by_line = [
        path_scores(tagger, LINES, word_indices) for word_indices in LINE_WORDS
    ]
    expected = [tag for scores in scores_by_line for tag in max(scores, key=scores.get)]
    assert tagger.tag(LINES).tolist() == expected


def test_gradients_match_finite_differences():
    tagger = make_random_tagger(LINES)
    tags = np.array([0, 1, 2, 0, 1, 1, 2, 0, 0, 1, 2, 2])

    def negative_log_likelihood() -> float:
        scored_lines = [
            (path_scores(tagger, LINES, indices), tuple(tags[indices]))
            for indices in LINE_WORDS
        ]
        return sum(
            np.logaddexp.reduce([*scores.values()]) - scores[gold_path]
            for scores, gold_path in scored_lines
        )

    gradients = tagger._gradients(LINES, tagger._features_of(LINES), tags)
    for params, gradient in zip((tagger.weights, tagger.moves), gradients):
        initial_loss = negative_log_likelihood()
        delta = 1e-7 * np.random.default_rng(1).normal(size=params.shape)
        params += delta
        assert negative_log_likelihood() - initial_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
