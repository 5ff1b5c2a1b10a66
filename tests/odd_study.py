"""A small study dataset covering edge cases. All participants, responses and posts are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from moodmill.sources.schemas import PHQ9_ITEMS

NAN = float("nan")

DICTIONARY = {
    "大学": 900,
    "大学生": 300,
    "学生": 800,
    "生活": 1000,
    "活": 20,
    "自杀": 50,
    "轻生": 10,
    "自杀倾向": 5,
    "闷闷不乐": 3,
    "开心": 400,
    "难过": 0,
    "没有": 2000,
    "我的": -4,
    "T恤": 30,
    "a|b": 1,
    "": 7,
}

# Synthetic texts, several of them deliberately malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "　  \x85",
    "​",
    "!!! ??? 😀",
    "a",
    "awwww yes",
    "soooo 1000 good",
    "see https://a.test/c now",
    "a http://x.test http://y.test b",
    "HTTP://LOUD.TEST www http",
    "café naïve don't",
    "ＦＵＬＬ width K elvin İstanbul ٣ digits",
    "I am SAD and unhappy, not happy. Never me, myself!",
    "commit suicide; suicidality; die by suicide; killmyself; kill   myself",
    "大学生活没有开心",
    "我的T恤 NOT Happy happy sad The 轻生，闷闷不乐",
    "自杀倾向自杀 难过难过难过 哈哈哈哈",
    "http://a.test/大学 only the link was Chinese",
    "㐀 outside the range 龦",
    "good good good good",
    'quotes " and \\ and\nnew lines',
    "pain and joy " * 400 + "suicide at the very end",
]
WORDS = "my day was good bad not happy sad pain love the dog walked tired suicide 生活 开心".split()


def make_responses(count: int = 240) -> list[dict]:
    """Generate survey responses with nulls, NaNs, out-of-range values, duplicates and one hot user ID."""
    rng, rows = random.Random(1), []
    edge_case_moods = [None, NAN, -0.5, 1.9999999999999]
    for index in range(count):
        severity = rng.randrange(4)
        answer_time = datetime(2024, 2, 27) + timedelta(hours=rng.randrange(0, 120, 6))
        item_scores = {
            item: float(min(3, max(0, severity + rng.choice([-1, 0, 0, 1]))))
            for item in PHQ9_ITEMS
        }
        for item in rng.sample(PHQ9_ITEMS, rng.choice([0, 0, 0, 0, 1, 1, 2, 3, 9])):
            item_scores[item] = rng.choice([None, None, None, NAN, NAN, -1.0, 1.5, 4.0])
        rows.append(
            {
                "response_id": 10**10 + (index * 7919) % 1009,
                "user_id": rng.choice(
                    [0, 0, 0, None, 1, 2, rng.randrange(3, 40), -(2**40)]
                ),
                **item_scores,
                "age": rng.choice([None, NAN, -3.0, 19.5, 20.0, 29.0, 47.0, 199.0]),
                "sex": rng.choice(
                    ["female"] * 4 + ["male", "male ", "", "transgender", None]
                ),
                "q10": rng.choice([None, NAN, float(severity), float(severity)]),
                "q47": rng.choice([None, -12.5, 0.0, 300.25]),
                "happiness_score": rng.choice(edge_case_moods + [4.0 - severity] * 8),
                "answer_time": rng.choice([answer_time] * 9 + [None]),
                "period_name": rng.choice(
                    ["morning", "midday", "evening", "Evening", None]
                ),
                "phq_day": rng.choice(
                    [None, -2, 0, 1, rng.randrange(90), rng.randrange(90)]
                ),
                "received_at": answer_time
                + timedelta(hours=rng.choice([-1, 0, 24, 25, 700])),
            }
        )
    rows += [{**row, "response_id": row["response_id"] + 5000} for row in rows[:8]]
    template_row = rows[-1]
    rows.append(
        {**template_row, **dict.fromkeys(PHQ9_ITEMS), "response_id": -1, "user_id": 77}
    )
    singleton_group_fields = {
        **dict.fromkeys(PHQ9_ITEMS, 3.0),
        "phq4": None,
        "sex": "alone in the group",
    }
    return [
        *rows,
        {**template_row, **singleton_group_fields, "response_id": 0, "user_id": 77},
    ]


def posts(count: int = 90) -> list[dict]:
    """Generate each edge-case post in both classes, plus random posts with valid and invalid labels."""
    rng = random.Random(2)
    labelled = [
        (text, label)
        for text in EDGE_CASE_TEXTS
        for label in ("suicide", "non-suicide")
    ]
    classes = ["non-suicide"] * 6 + ["suicide"] * 2 + [None, "", "Suicide", "suicide "]
    for _ in range(count):
        text = " ".join(rng.choices(WORDS, k=rng.randrange(1, 14)))
        labelled.append((text, rng.choice(classes)))
    labelled += [(None, None), (" ", "unsure")]
    return [
        {"post_id": 3 * n - 9, "text": post_text, "class": post_class}
        for n, (post_text, post_class) in enumerate(labelled)
    ]


def make_model_log(
    ids: list[int], id_column: str, value_column: str, values: list
) -> list[dict]:
    """Generate a prediction log with failures, retry duplicates and models with one or no samples."""
    rng = random.Random(3)
    rows = [
        {
            id_column: record_id,
            "model": model,
            "fold": rng.randint(1, 5),
            value_column: rng.choice(values),
        }
        for model in ("b", "a")
        for record_id in ids
    ]
    rows += [{**row, "model": "twin of a"} for row in rows if row["model"] == "a"]
    rows += [
        {id_column: record_id, "model": "flat", "fold": 1, value_column: 0.5}
        for record_id in ids[:20]
    ]
    rows += [{id_column: ids[-1], "model": "lone", "fold": 2, value_column: 0.25}]
    rows += [{id_column: ids[0], "model": "lone", "fold": 2, value_column: 0.25}]
    rows += [{id_column: ids[0], "model": "failed", "fold": 1, value_column: None}]
    rows += [{id_column: 123456789, "model": "stray", "fold": 1, value_column: 0.9}]
    return rows + rows[:30] * 2


def fold_reports() -> list[dict]:
    score_strings = [
        *(
            "[0.8, 0.7]",
            "[0.7,0.8]",
            " [ 7.5e-1 , None ] ",
            "[0.7500000001]",
            "[-1, 2E+1]",
        ),
        *(
            "[None]",
            "[]",
            "[ ]",
            "[0.9, ",
            "[0.9,]",
            "[.9]",
            "[9.]",
            "[+9]",
            "[0.9 0.9]",
            "[nan]",
        ),
        *("[none]", "[[0.9]]", "x[0.9]", "[0.9]\n", "failed", "", None),
    ]
    reports = [
        (raw_scores, model)
        for raw_scores in score_strings
        for model in ("forest", "baseline", "Baseline")
    ]
    return [
        {
            "report_id": 100 - index,
            "run_id": index // 12,
            "model": model,
            "f1_scores": raw_scores,
        }
        for index, (raw_scores, model) in enumerate(reports)
    ]


def feature_weights() -> list[dict]:
    rng = random.Random(4)
    features = [
        *(
            "intercept",
            "text_length_scaled",
            "sentiment_score_scaled",
            "Text_length_scaled",
        ),
        *(
            "tfidf_tfidf_die",
            "TFIDF_die",
            "x_tfidf_pain",
            "tfidf_walk_NOT_die",
            "tfidf_not happy",
        ),
        *("", "tfidf_", *(f"tfidf_{word}" for word in WORDS)),
    ]
    rows = [
        {
            "feature": name,
            "model": model,
            "importance": rng.choice([0.0, 0.25, 0.1, None, NAN]),
        }
        for model in ("trees_a", "trees_b")
        for name in features
    ]
    rows += [
        {"feature": name, "model": "ties", "importance": 0.125} for name in features
    ]
    rows += [
        {"feature": name, "model": "linear", "coefficient": rng.gauss(0, 1)}
        for name in features
    ]
    rows += [{"feature": "tfidf_unseen", "model": "unrelated", "coefficient": 2.0}]
    return [*rows, {"feature": "intercept", "model": "broken", "coefficient": NAN}]


def make_tables() -> dict[str, list[dict]]:
    """Return the records of every table except the uploads, keyed by table name."""
    post_ids = [post["post_id"] for post in posts()]
    response_ids = [response["response_id"] for response in make_responses()]
    scores = [None, NAN, 0.0, 0.1, 0.5, 0.51, 0.9, 1.0]
    estimates = [None, NAN, -4.0, 3.0, 9.5, 31.0]
    return {
        "survey_responses": make_responses(),
        "posts": posts(),
        "segment_words": [
            {"word": word, "frequency": frequency}
            for word, frequency in DICTIONARY.items()
        ],
        "post_scores": make_model_log(post_ids, "post_id", "score", scores),
        "total_estimates": make_model_log(
            response_ids, "response_id", "estimate", estimates
        ),
        "fold_reports": fold_reports(),
        "feature_weights": feature_weights(),
    }
