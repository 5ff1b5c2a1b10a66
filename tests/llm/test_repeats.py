"""Test suffix sorting and substring deduplication against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.repeats import find_duplicate_substrings, remove_repeats
from moodmill.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    make_text,
    collect_sorted_tuples,
)


def reference_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[n : n + length] for n in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        ranges = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        result.append(
            (
                doc_id,
                ranges,
                bytes(byte for byte, masked in zip(text, duplicate_mask) if not masked),
            )
        )
    return sort_rows(result)


def test_difference_cover_generates_all_residues():
    assert set((DIFFERENCE_COVER[:, None] - DIFFERENCE_COVER).ravel() % PERIOD) == set(
        range(PERIOD)
    )


@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"\0" * 90, b"ab" * 70]), max_size=12
    )
)
@settings(deadline=None, database=None, max_examples=60)
def test_buckets_form_suffix_array_with_long_common_prefixes(fragments):
    text = b"".join(fragments)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(np.arange(len(text)), 100)
    )
    assert max(map(len, buckets)) <= 100
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


def test_duplicate_substrings_match_brute_force(spark):
    passage = make_text(1, 90)
    boundary_text = "".join(random.Random(1).choices("ABCDEFGH", k=599))
    texts = [
        *(
            f"{make_text(10 + n, n)} {passage} {make_text(50 + n, 40)}"
            for n in range(25)
        ),
        *(
            f"{sep}{boundary_text[:200]}{sep}{boundary_text[200:399]}{sep}"
            for sep in "12"
        ),
        *[boundary_text[399:], boundary_text[399:499], boundary_text[499:]],
        make_text(2, 60) + " between " + make_text(2, 60),
        *["z" * 200, "y" * 201, "ab" * 3000, "né " * 400],
        make_text(3, 30_000) + passage + make_text(4, 10_000),
    ]
    duplicate_rows = [(500, make_text(5, 80))] * 3 + [
        (501, make_text(6, 80)),
        (501, passage),
        (None, passage),
    ]
    rows = [*enumerate(texts), *duplicate_rows, *EDGE_CASE_ROWS]
    assert collect_sorted_tuples(
        find_duplicate_substrings(make_documents_df(spark, rows))
    ) == reference_repeats(rows, 200)


def test_splitting_skewed_anchors_finds_all_duplicates(spark):
    rng = random.Random(2)
    noise = ["".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(300)]
    rows = list(
        enumerate(
            f"{prefix}a very common line{suffix}"
            for prefix, suffix in zip(noise, noise[::-1])
        )
    )
    actual_df = find_duplicate_substrings(
        make_documents_df(spark, rows), length=21, crowded_bytes=60
    )
    assert collect_sorted_tuples(actual_df) == reference_repeats(rows, 21)


def test_deduplication_preserves_utf8_boundaries_and_other_columns(spark):
    passage = make_text(1, 90)
    unique_text = make_text(2, 90)
    rows = [(1, f"left é{passage}é right"), (2, f"ĩ{passage}è"), (3, passage)]
    rows += [(4, unique_text), *EDGE_CASE_ROWS]
    expected_df = make_documents_df(
        spark, [(1, "left  right"), (2, ""), (4, unique_text), *EDGE_CASE_ROWS]
    )
    assert collect_sorted_tuples(
        remove_repeats(make_documents_df(spark, rows))
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text_have_no_duplicates(spark, rows):
    assert collect_sorted_tuples(
        find_duplicate_substrings(make_documents_df(spark, rows))
    ) == reference_repeats(rows, 200)
