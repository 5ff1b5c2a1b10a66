"""Small test corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from moodmill.operators.staging import literal_table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "owner",
    "check",
    "item",
    "score",
    "spans",
    "kept",
    "copies",
    "toxic",
    "a.b",
)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu wa ñe öl".split()
TEXT_FRAGMENTS = [
    *"  \n\t\r.,'!<>|-_9é́İΣß日🙂  \x85\x1c\x00×µªÿ",
    *[
        "the",
        "ing",
        "'s",
        "'LL",
        "aaaa",
        "É",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "12",
    ],
]

# These insults are made up for the tests.
INSULTS = ["snork", "Blatherwick", "gorp", "dimwaddle", "würg"]
LABELS_SCHEMA = "doc_id bigint, toxic int"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Twice the SAME row"),
    (9005, "Twice the SAME row"),
    (None, "a text without an id, né 日本語 🙂"),
    (-7, "nul \x00 and no-break space"),
]


def make_text(seed: int, n_words: int) -> str:
    """Generate synthetic text. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_texts(count: int) -> list[str]:
    """Generate short texts from characters that are hard to tokenize."""
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)
    ]


def make_toxic_text(seed: int, n_words: int) -> str:
    """Generate synthetic text in which about one word in fifty is an insult."""
    rng = random.Random(seed)
    words = make_text(seed, n_words).split()
    for _ in range(2 + n_words // 50):
        words.insert(
            rng.randrange(n_words), rng.choice(INSULTS) + rng.choice(["", ",", "!"])
        )
    return " ".join(words)


def corpus(doc_ids: range) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows in which every sixth document is toxic."""
    return [
        (n, (make_text if n % 6 else make_toxic_text)(n, 20 + n % 300)) for n in doc_ids
    ]


def reference_simhash(text: str) -> int:
    """Compute a reference SimHash one bit at a time."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding metadata and conflicting columns."""
    docs_df = literal_table(spark, rows, "doc_id bigint, text string")
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    return docs_df.withColumns(
        metadata_columns | {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(vec_id, embedding, label)`` rows, adding conflicting columns."""
    vectors_df = literal_table(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    return vectors_df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "lists", "rank")}
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def reference_connected_components(node_ids: Sequence, has_edge) -> list:
    """Return the smallest non-null ID in each node's component. ``has_edge`` takes two indices."""
    labels: dict[int, object] = {}
    for start in range(len(node_ids)):
        if start not in labels:
            component, unvisited = [start], set(range(len(node_ids))) - {start}
            for node in component:
                neighbors = {other for other in unvisited if has_edge(node, other)}
                component += neighbors
                unvisited -= neighbors
            non_null_ids = [
                node_ids[node] for node in component if node_ids[node] is not None
            ]
            labels |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [labels[index] for index in range(len(node_ids))]
