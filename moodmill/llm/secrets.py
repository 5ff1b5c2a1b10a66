"""Detect passwords and keys in text using a single DFA for all rules.

The rules are compiled once, by subset construction and minimisation, into a transition table
of a few hundred states. Tasks scan each byte once regardless of the number of rules, and no
shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from moodmill.llm.arrays import flatten_to_bytes
from moodmill.llm.documents import (
    select_id_and_text,
    wrap_with_join_key,
    unwrap_with_text,
)
from moodmill.llm.spans import SPANS_TYPE, Rule, Scanner, mask_spans, to_span_lists
from moodmill.llm.tasks import map_texts


def _min_length_validator(length: int) -> Callable[[bytes], bool]:
    return lambda match: len(match) >= length


def _has_long_value(assignment: bytes) -> bool:
    value = re.split(rb"[:=]", assignment, maxsplit=1)[1].lstrip(b" \"'")
    return len(value) >= 12


# Most minimum lengths use validators, since counted repetition would multiply the DFA states.
RULES = (
    Rule(
        "assign",
        rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        _has_long_value,
    ),
    Rule("access", rb"AKIA[A-Z0-9]+", _min_length_validator(18)),
    Rule("hex", rb"[0-9a-f]{16,}"),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", base=False),
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]+", _min_length_validator(40), base=False),
    Rule("slack", rb"xox[abprs]-[A-Za-z0-9-]+", _min_length_validator(20), base=False),
    Rule("stripe", rb"[rs]k_live_[A-Za-z0-9]+", _min_length_validator(24), base=False),
    Rule("google", rb"AIza[\w-]+", _min_length_validator(39), base=False),
    Rule("jwt", rb"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", base=False),
    Rule("bearer", rb"Bearer [\w.~+/=-]+", _min_length_validator(27), base=False),
    Rule("url_password", rb"://[\w.%-]+:[^\s/@]+@", base=False),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans``, sorted by start, then rule order.

    Spans of different kinds may overlap. Null and empty texts have no spans. Texts are scanned
    in full regardless of length, and duplicate rows each produce a result.
    """
    scanner = Scanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        return to_span_lists(data, offsets, scanner.find(data, offsets), scanner.kinds)

    return select_id_and_text(docs).select(
        "doc_id", map_texts(scan_batch, SPANS_TYPE, "text").alias("spans")
    )


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each secret with a ``<KIND>`` placeholder. Null texts stay null."""
    scanner = Scanner(rules)

    def mask_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        return mask_spans(data, offsets, scanner.find(data, offsets), scanner.kinds)

    return unwrap_with_text(
        wrap_with_join_key(docs), map_texts(mask_batch, "string", "row.text")
    )
