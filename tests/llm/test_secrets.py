"""Test the secret scanner's multi-pattern DFA against Python's regular expressions.

All passwords and keys are synthetic test data.
"""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.automaton import DFA
from moodmill.llm.secrets import find_secrets, mask_secrets
from moodmill.llm.spans import Rule, Scanner
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    make_text,
    collect_sorted_tuples,
)

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
PATTERNS = [
    (
        "assign",
        SECRET_NAME_PATTERN + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_spans(text: str) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end(), "base": True}
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_base_spans_match_individual_regexes(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "X7X7X7X",
        "0a1b2c3d",
    ]
    fragments += "==: \"'é🙂\n."
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += [
        "token=secret: aaaaaaaaaaaaz",
        "0123456789",
        "abcdef0123",
        "token=" + "Z" * 5000,
    ]
    rows = [
        *enumerate([*texts, make_text(1, 450_000) + " secret = 0123456789abcdef"]),
        *EDGE_CASE_ROWS,
    ]
    expected = [(doc_id, reference_spans(text or "")) for doc_id, text in rows]
    assert {span["kind"] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_sorted_tuples(
        find_secrets(make_documents_df(spark, rows))
    ) == sort_rows(expected)


def test_extra_rules_add_spans_and_masking_preserves_other_columns(spark):
    text = f"né ghp_{'Z' * 36} at db://me:pw@host, token={'0a' * 10}!"
    docs_df = make_documents_df(spark, [(1, text), *EDGE_CASE_ROWS])
    spans = dict(collect_sorted_tuples(find_secrets(docs_df)))[1]
    kinds = [(span["kind"], span["base"]) for span in spans]
    assert kinds == [
        ("github", False),
        ("url_password", False),
        ("assign", True),
        ("hex", True),
    ]
    expected = [(1, "né <GITHUB> at db<URL_PASSWORD>host, <ASSIGN>!"), *EDGE_CASE_ROWS]
    assert collect_sorted_tuples(mask_secrets(docs_df)) == collect_sorted_tuples(
        make_documents_df(spark, expected)
    )
    assert find_secrets(make_documents_df(spark, [])).count() == 0


def test_dfa_has_minimal_state_count():
    assert len(DFA.anchored(rb"(a|b)*abb").moves) == 5
    assert len(DFA.anchored(rb"a+|aa+|(aa)+a").moves) == 3


@pytest.mark.parametrize("pattern", [rb"^a", rb"(a)\1", rb"a(?=b)", rb"a+?", rb"a*"])
def test_dfa_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        DFA.anchored(pattern)


def test_vectorized_scan_matches_sequential_scan_across_lane_boundaries():
    dfa = DFA.searching_backwards([rb"x(aa)+y", rb"a{3}"])
    data = np.frombuffer(
        (b"y" + b"a" * 1500 + b"xy" + b"a" * 1201 + b"x") * 2, np.uint8
    )
    state, expected = 0, []
    for byte in data:
        state = dfa.moves[state, byte]
        expected.append(dfa.accepts[state])
    assert dfa.scan(data).tolist() == expected


MIXED_PATTERNS = [rb"a|ab|abc+", rb"(?i:B)[^a]{1,2}", rb"(ab|c){2,}"]
MIXED_SCANNER = Scanner(
    [Rule(str(index), pattern) for index, pattern in enumerate(MIXED_PATTERNS)]
)


@given(st.text("abcB", max_size=25))
@settings(deadline=None, database=None)
def test_matches_are_leftmost_longest(text):
    data, expected = text.encode(), []
    for kind, pattern in enumerate(MIXED_PATTERNS):
        last_end = 0
        for start in range(len(data)):
            ends = [
                end
                for end in range(len(data) + 1)
                if re.fullmatch(pattern, data[start:end])
            ]
            if ends and start >= last_end:
                expected.append((start, kind, last_end := max(ends), True))
    actual = MIXED_SCANNER.find(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    assert actual.tolist() == sorted(expected)
