"""Test text cleaning, segmentation and scoring. All texts are synthetic."""

import math
import random
import re

import pytest

from moodmill import jobs
from moodmill.functions.text import count_keyword_matches, clean_text
from moodmill.operators.segmentation import Segmenter
from moodmill.operators.staging import literal_table
from moodmill.plans.posts.text import add_lexicon_scores, clean_posts
from tests.odd_study import DICTIONARY
from tests.support import collect_by_key, collect_rows

PARAMETRIZE_BROADCAST_ROWS = pytest.mark.parametrize(
    "broadcast_rows", [1000, 1], ids=["broadcast", "joined"]
)


def make_texts_df(spark, texts):
    return literal_table(spark, enumerate(texts), "post_id bigint, text string")


def make_segmenter(spark, frequencies, broadcast_rows=1000):
    dictionary = literal_table(
        spark, frequencies.items(), "word string, frequency bigint"
    )
    return Segmenter(dictionary, broadcast_rows)


def enumerate_segmentations(text, vocabulary):
    """Yield all segmentations into known words and single characters, longest prefix first."""
    if not text:
        yield []
    for end in range(len(text), 0, -1):
        if end == 1 or text[:end] in vocabulary:
            yield from (
                [text[:end], *rest]
                for rest in enumerate_segmentations(text[end:], vocabulary)
            )


@pytest.fixture(scope="module")
def overlapping():
    """Return a dictionary of heavily overlapping words and texts from the same small alphabet."""
    rng = random.Random(5)
    alphabet = "一丁七万丈三上下不与丐丑专且世丘丙业龥"
    words = ("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(150))
    frequencies = {word: rng.choice([0, 1, 50, 50, 900]) for word in words} | {
        "一a": 70,
        "": 3,
    }
    fragments = [*frequencies, " ", "Ab1"]
    return frequencies, [
        "一" + "".join(rng.choices(fragments, k=5)) for _ in range(150)
    ]


def test_clean_text_applies_steps_in_order(spark):
    expected = {
        "awwww yes": "a yes",
        "soooo 1000 good": "so 10 good",
        "see https://a.b/c now": "see  now",
        "a http://x http://y b": "a b",
        "café naïve": "caf nave",
        "don't": "dont",
        "http": "http",
        " one　two\r\n": "one two",
        "x" * 200_000 + " end": "x end",
        None: "",
    }
    assert (
        dict(
            make_texts_df(spark, expected).select("text", clean_text("text")).collect()
        )
        == expected
    )


def test_chinese_texts_keep_case_and_stop_words(spark):
    expected = {
        "I am SAD at the lake": "am depression lake",
        "The 大学生活 is SAD sad 轻生了": "The 大学生 is SAD depression 自杀",
        "!!!": "",
    }
    cleaned = clean_posts(
        make_texts_df(spark, expected), make_segmenter(spark, DICTIONARY)
    )
    assert dict(cleaned.select("text", "clean_text").collect()) == expected


def test_clean_posts_accepts_custom_stop_words(spark):
    posts = make_texts_df(spark, ["the calm lake"])
    cleaned = clean_posts(posts, make_segmenter(spark, {}), stop_words=["calm"])
    assert cleaned.first().clean_text == "the lake"


def test_keyword_counts_include_overlapping_matches(spark):
    expected = {
        "commit suicide": 2,
        "suicidality": 2,
        "Suicide": 0,
        "自杀倾向 自杀": 3,
        "": 0,
    }
    counts = make_texts_df(spark, expected).select(
        "text", count_keyword_matches("text")
    )
    assert dict(counts.collect()) == expected


def test_lexicon_scores_on_raw_text(spark):
    sentence = make_texts_df(
        spark, ["I am feeling very sad and I don't know what to do."]
    )
    scores = add_lexicon_scores(sentence.selectExpr("split(text, ' ') AS tokens")).drop(
        "tokens"
    )
    assert tuple(scores.first()) == pytest.approx((-1 / 12, 1 / 12, 2 / 12, 0))


@PARAMETRIZE_BROADCAST_ROWS
def test_longest_match_returns_greedy_segmentation(spark, overlapping, broadcast_rows):
    frequencies, texts = overlapping
    segmenter = make_segmenter(spark, frequencies, broadcast_rows)
    posts = make_texts_df(spark, [*texts, "latin"])
    segmented = segmenter.longest_match(posts, "post_id", "text", "tokens")
    actual = {row["text"]: row["tokens"] for row in collect_rows(segmented)}
    assert actual.pop("latin") is None
    for text in texts:
        runs = re.findall("[a-zA-Z0-9]+|[一-龥]+", text)
        segmentations = [
            [run] if run.isascii() else next(enumerate_segmentations(run, frequencies))
            for run in runs
        ]
        assert actual[text] == sum(segmentations, [])


@PARAMETRIZE_BROADCAST_ROWS
def test_most_probable_matches_brute_force(spark, overlapping, broadcast_rows):
    frequencies, texts = overlapping
    total = sum(max(frequency, 1) for frequency in frequencies.values())

    def log_probability(tokens):
        chinese_tokens = [token for token in tokens if not token.isascii()]
        return sum(
            math.log(max(frequencies.get(token, 1), 1) / total)
            for token in chinese_tokens
        )

    def find_best_segmentation(run):
        return max(
            enumerate_segmentations(run, frequencies),
            key=lambda tokens: round(log_probability(tokens), 9),
        )

    segmenter = make_segmenter(spark, frequencies, broadcast_rows)
    rows = collect_rows(
        segmenter.most_probable(make_texts_df(spark, texts), "post_id", "text")
    )
    assert len(rows) == len(texts)
    for row in rows:
        runs = re.findall("[a-zA-Z0-9]+|[一-龥]+", row["text"])
        assert row["tokens"] == sum(
            ([run] if run.isascii() else find_best_segmentation(run) for run in runs),
            [],
        )
        assert row["log_probability"] == pytest.approx(log_probability(row["tokens"]))


def test_most_probable_breaks_ties_by_longest_first_token(spark):
    segmenter = make_segmenter(spark, {"上下": 5, "下不": 5})
    segmented = segmenter.most_probable(
        make_texts_df(spark, ["上下不"]), "post_id", "text"
    )
    assert segmented.first().tokens == ["上下", "不"]


def test_tokens_concatenate_to_cleaned_text(spark, odd_data):
    cleaned = dict(jobs.posts_scrub_text(spark, odd_data).collect())
    segmented = collect_by_key(jobs.posts_segment_chinese(spark, odd_data), "post_id")
    assert {post_id: "".join(row["tokens"]) for post_id, row in segmented.items()} == {
        post_id: text.replace(" ", "")
        for post_id, text in cleaned.items()
        if not text.isascii()
    }
    assert ["大学", "生活", "没有", "开心"] in [
        row["tokens"] for row in segmented.values()
    ]
