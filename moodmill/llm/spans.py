"""Find text spans that match rules, report their code point offsets, and mask them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from moodmill.llm.arrays import to_list_array
from moodmill.llm.automaton import SEPARATOR, DFA

# Offsets are in code points, and ``end`` is exclusive. ``base`` is true if the span was matched
# by one of the operator's fixed base rules.
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"

# Within a task, positions are byte offsets into a slice of texts, and kinds are integer indices.
SPAN_DTYPE = np.dtype(
    [("start", np.int64), ("kind", np.int64), ("end", np.int64), ("base", bool)]
)


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost-longest matches become spans if they pass ``check``.

    Matches of the same rule never overlap. A match that fails the check is discarded, and the
    search resumes at its end.
    """

    kind: str
    pattern: bytes
    check: Callable[[bytes], object] = bool
    base: bool = True


class Scanner:
    """Multi-pattern matcher that finds the match starts for all rules in a single DFA pass."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        self.kinds = [rule.kind for rule in rules]
        self.starts = DFA.searching_backwards([rule.pattern for rule in rules])
        self.ends = [DFA.anchored(rule.pattern) for rule in rules]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the spans in the concatenated texts, sorted by start, then rule order."""
        delimited = np.insert(data, offsets[1:], SEPARATOR)
        start_masks = self.starts.scan(delimited[::-1])[::-1]
        candidates = np.flatnonzero(start_masks)
        text = delimited.tobytes()
        matches = []
        for kind, (rule, anchored_dfa) in enumerate(zip(self.rules, self.ends)):
            end = 0
            for start in candidates[start_masks[candidates] >> kind & 1 == 1].tolist():
                if start >= end:
                    end = anchored_dfa.longest_match(text, start)
                    if rule.check(text[start:end]):
                        matches.append((start, kind, end, rule.base))
        spans = np.array(sorted(matches), SPAN_DTYPE)
        separators_before = np.searchsorted(
            np.flatnonzero(delimited == SEPARATOR), spans["start"]
        )
        spans["start"] -= separators_before
        spans["end"] -= separators_before
        return spans


def to_span_lists(
    data: np.ndarray, offsets: np.ndarray, spans: np.ndarray, kinds: Sequence[str]
) -> pa.Array:
    """Convert sorted byte spans to one ``SPANS_TYPE`` value per text."""
    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_positions, byte_offsets)

    list_offsets = np.searchsorted(spans["start"], offsets)
    text_starts = np.repeat(to_code_point_offsets(offsets[:-1]), np.diff(list_offsets))
    fields = {
        "kind": pa.array(kinds, pa.string()).take(spans["kind"].copy()),
        "start": to_code_point_offsets(spans["start"]) - text_starts,
        "end": to_code_point_offsets(spans["end"]) - text_starts,
        "base": spans["base"].copy(),
    }
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)), list_offsets
    )


def mask_spans(
    data: np.ndarray, offsets: np.ndarray, spans: np.ndarray, kinds: Sequence[str]
) -> pa.Array:
    """Replace each span with a ``<KIND>`` placeholder, returning null for texts with no spans.

    Overlapping spans are merged into one placeholder that uses the first span's kind.
    """
    list_offsets = np.searchsorted(spans["start"], offsets)
    masked: list[bytes | None] = [None] * (len(offsets) - 1)
    for row in np.flatnonzero(np.diff(list_offsets)):
        parts, cursor = [], offsets[row]
        for start, kind, end, _ in spans[
            list_offsets[row] : list_offsets[row + 1]
        ].tolist():
            if start >= cursor:
                parts += [data[cursor:start], f"<{kinds[kind].upper()}>".encode()]
            cursor = max(cursor, end)
        masked[row] = b"".join([*parts, data[cursor : offsets[row + 1]]])
    return pa.array(masked, pa.string())
