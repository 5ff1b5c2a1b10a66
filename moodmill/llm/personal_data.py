"""Detect and mask PII in text: email addresses, IP addresses, card numbers and phone numbers.

Strict regex rules match the standard formats. A conditional random field (CRF) over word shapes
then tags every word and adds spans that do not overlap a rule match, such as a phone number
without its country code or a card number next to other digits. The CRF is trained on a small
table of labelled excerpts; ``label_by_rules`` generates one from the corpus if none is available.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodmill.functions.randomness import random_uniform
from moodmill.llm.arrays import flatten_to_bytes
from moodmill.llm.crf import OUTSIDE_TAG, SequenceBatch, ShapeTagger
from moodmill.llm.documents import (
    select_id_and_text,
    wrap_with_join_key,
    unwrap_with_text,
)
from moodmill.llm.spans import (
    SPAN_DTYPE,
    SPANS_TYPE,
    Rule,
    Scanner,
    mask_spans,
    to_span_lists,
)
from moodmill.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    materialize,
    slice_text_batches,
    to_utf8_bytes,
)
from moodmill.operators.sampling import sample_rows
from moodmill.operators.staging import repartition_if_small

SAMPLE_DOCUMENTS = 4000
MAX_EXAMPLES = 2500
MAX_EXAMPLE_CHARS = 1000
CONTEXT_CHARS = 32
LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


def _extract_digits(match: bytes) -> list[int]:
    return [byte - ord("0") for byte in re.sub(rb"\D", b"", match)]


def _is_ipv4_address(match: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in re.findall(rb"\d+", match)]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, b"255") for octet in octets
    )


def _is_card_number(match: bytes) -> bool:
    digits = _extract_digits(match)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone_number(match: bytes) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


RULES = (
    Rule("email", rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    Rule("ip", rb"[0-9]+(\.[0-9]+){3}", _is_ipv4_address),
    Rule("card", rb"[0-9]([ -]?[0-9])+", _is_card_number),
    Rule("phone", rb"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)
PII_KINDS = [rule.kind for rule in RULES]

# Word shapes capture neither specific letters nor checksums, so predictions need validation too.
VALIDATORS = {
    "email": lambda value: b"@" in value or re.search(rb"(?i)\Wat\W", value),
    "ip": _is_ipv4_address,
    "card": _is_card_number,
    "phone": lambda value: 7 <= len(_extract_digits(value)) <= 15,
}

# (pattern, replacement) pairs that generate alternative formats for each PII kind.
FORMAT_AUGMENTATIONS = {
    "email": [("@", "[at]"), ("@", "(at)")],
    "ip": [(r"\.", "[.]")],
    "card": [(r"(\d{4})[ -]?(?=\d)", r"\1 "), (r"(\d{4})[ -]?(?=\d)", r"\1-")],
    "phone": [(r"^\+\d+ ", ""), (r"^\+\d+ \((\d+)\) ", r"\1-")],
}


def label_by_rules(docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Generate labelled excerpts (``text``, ``spans``) from about ``sample_size`` documents.

    Each rule match yields positive examples (original and augmented formats) and negative
    examples (numeric fragments of the value), all with the surrounding context. Additional
    negatives come from digits and symbols the rules do not match, and from the start of each text.
    """
    fraction = sample_size / max(docs.count(), 1)
    sample = docs.select("text").filter(random_uniform("text", "excerpts") < fraction)
    texts = sample.select(to_utf8_bytes("text").alias("text"))
    return map_batches(
        texts,
        partial(_generate_excerpt_batches, scanner=Scanner(RULES)),
        LABELLED_SCHEMA,
    ).distinct()


def train_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> ShapeTagger:
    """Fit the tagger on a sample of at most ``max_examples`` labelled excerpts.

    Each entry in ``spans`` has a ``kind``, and ``start`` and ``end`` as code point offsets into
    ``text``. Excerpts that are null or longer than ``MAX_EXAMPLE_CHARS`` are excluded. If there
    are no labelled spans, the tagger predicts none.
    """
    short_excerpts = materialize(
        labelled.filter(f"length(text) <= {MAX_EXAMPLE_CHARS}").select("text", "spans")
    )
    examples = (
        sample_rows(short_excerpts, "text", max_examples).toArrow().sort_by("text")
    )
    data, offsets = flatten_to_bytes(examples["text"])
    sequences = SequenceBatch.of(data, offsets)
    tags = np.full(len(sequences.starts), OUTSIDE_TAG)
    for offset, example in zip(offsets, examples.to_pylist()):
        for span in example["spans"] or ():
            start = offset + len(example["text"][: span["start"]].encode())
            end = offset + len(example["text"][: span["end"]].encode())
            first_token = np.searchsorted(sequences.ends, start, "right")
            span_tags = tags[first_token : np.searchsorted(sequences.starts, end)]
            span_tags[:] = 2 * PII_KINDS.index(span["kind"]) + 2
            span_tags[:1] -= 1
    return ShapeTagger.fit(sequences, tags, len(PII_KINDS))


def find_pii(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``, sorted by start, then ``PII_KINDS`` order.

    Rule spans are flagged ``base`` and may overlap if their kinds differ; tagger spans never
    overlap another span. A null or empty text has no spans, long texts are not truncated, and
    duplicate rows each produce an output row.
    """
    find_spans = partial(
        _scan_texts, report=to_span_lists, scanner=Scanner(RULES), tagger=tagger
    )
    return select_id_and_text(docs).select(
        "doc_id", map_texts(find_spans, SPANS_TYPE, "text").alias("spans")
    )


def mask_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Return all documents with each PII span replaced by ``<KIND>``. Null texts stay null."""
    mask_texts = partial(
        _scan_texts, report=mask_spans, scanner=Scanner(RULES), tagger=tagger
    )
    return unwrap_with_text(
        wrap_with_join_key(repartition_if_small(docs)),
        map_texts(mask_texts, "string", "row.text"),
    )


def _scan_texts(
    texts: pa.Array, report, scanner: Scanner, tagger: ShapeTagger
) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    rule_spans = scanner.find(data, offsets)
    tagger_spans = _predict_spans(data, offsets, tagger)
    running_max_end = np.maximum.accumulate(np.append(0, rule_spans["end"]))
    is_disjoint = (
        running_max_end[np.searchsorted(rule_spans["start"], tagger_spans["end"])]
        <= tagger_spans["start"]
    )
    return report(
        data,
        offsets,
        np.sort(np.append(rule_spans, tagger_spans[is_disjoint])),
        PII_KINDS,
    )


def _predict_spans(
    data: np.ndarray, offsets: np.ndarray, tagger: ShapeTagger
) -> np.ndarray:
    sequences = SequenceBatch.of(data, offsets)
    tags = tagger.tag(sequences)
    is_begin = tags % 2 == 1
    is_inside = (tags != OUTSIDE_TAG) & ~is_begin
    is_end = (tags != OUTSIDE_TAG) & ~np.append(is_inside[1:], False)[: len(tags)]
    spans = []
    for start, tag, end in zip(
        sequences.starts[is_begin], tags[is_begin], sequences.ends[is_end]
    ):
        left_stripped = data[start:end].tobytes().lstrip(b"\"'<")
        value = left_stripped.rstrip(b"\"'>.,;:!?")
        if VALIDATORS[PII_KINDS[tag // 2]](value):
            spans.append(
                (
                    end - len(left_stripped),
                    tag // 2,
                    end - len(left_stripped) + len(value),
                    False,
                )
            )
    return np.array(spans, SPAN_DTYPE)


def _generate_excerpt_batches(batches: Batches, scanner: Scanner) -> Iterator[Sequence]:
    for batch in slice_text_batches(batches, "text"):
        data, offsets = flatten_to_bytes(batch["text"])
        span_lists = to_span_lists(
            data, offsets, scanner.find(data, offsets), PII_KINDS
        ).to_pylist()
        texts = pc.cast(batch["text"], pa.string()).to_pylist()
        rows = [
            row
            for text, spans in zip(texts, span_lists)
            for row in _generate_text_excerpts(text, spans)
        ]
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        yield [row[0] for row in rows], pa.array(
            [row[1] for row in rows], pa.list_(span_type)
        )


def _generate_text_excerpts(
    text: str, spans: list[dict]
) -> Iterator[tuple[str, list[tuple]]]:
    ends = np.maximum.accumulate([0, *(span["end"] for span in spans)])
    gaps = [
        text[end:start]
        for end, start in zip(ends, [*(s["start"] for s in spans), None])
    ]
    yield gaps[0][: 2 * CONTEXT_CHARS], []
    for gap in gaps:
        for match in islice(
            re.finditer(rf"(\d|[^\w\s.,]).{{0,{2 * CONTEXT_CHARS}}}", gap), 2
        ):
            yield gap[max(match.start() - CONTEXT_CHARS, 0) : match.end()], []
    for prefix, span, suffix in zip(gaps, spans, gaps[1:]):
        prefix = prefix[-CONTEXT_CHARS:]
        suffix = suffix[:CONTEXT_CHARS]
        kind, value = span["kind"], text[span["start"] : span["end"]]
        for variant in {
            value,
            *(
                re.sub(*augmentation, value)
                for augmentation in FORMAT_AUGMENTATIONS[kind]
            ),
        }:
            yield prefix + variant + suffix, [
                (kind, len(prefix), len(prefix) + len(variant))
            ]
        digit_groups = re.findall(r"\d{1,4}", value)
        for negative in {
            " ".join(digit_groups[-1:]),
            " ".join(digit_groups[:2]),
            ".".join(digit_groups[:2]),
        }:
            yield prefix + negative + suffix, []
