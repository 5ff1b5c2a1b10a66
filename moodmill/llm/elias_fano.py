"""Elias-Fano encoding of sorted integers, with batched lookups directly on the encoded data.

Each value's low bits are stored verbatim. Its high bits ``h`` set bit ``h + i`` of a bit vector,
where ``i`` is its position. Storing ``n`` values below ``u`` takes about ``2 + log2(u / n)``
bits per value. A rank index (the number of set bits before each word) provides random access.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from moodmill.llm.arrays import sliding_uint64_view, lengths_to_offsets

# Lookup table of the set-bit positions for each byte value.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8).ravel()


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing integer sequence backed by zero-copy views of its encoded buffer."""

    size: int
    low_width: int
    low_bits: np.ndarray
    high_words: np.ndarray
    ones_before: np.ndarray

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        size = len(values)
        max_value = int(values.max(initial=0))
        low_width = min(max(max_value // max(size, 1), 1).bit_length() - 1, 56)
        low = (values & (2**low_width - 1)).astype(np.uint64)
        n_low_words = size * low_width // 64 + 2
        word_idx, shift = np.divmod(
            np.arange(size, dtype=np.uint64) * np.uint64(low_width), 64
        )
        packed = np.zeros(n_low_words, np.uint64)
        np.add.at(packed, word_idx.view(np.int64), low << shift)
        np.add.at(packed, word_idx.view(np.int64) + 1, low >> 1 >> (63 - shift))

        bits = np.zeros(((max_value >> low_width) + size) // 64 * 64 + 64, bool)
        bits[(values >> low_width) + np.arange(size)] = True
        high_words = np.packbits(bits, bitorder="little").view("<u8")
        ones_before = lengths_to_offsets(np.bitwise_count(high_words))[:-1].astype(
            "<u4"
        )
        header = np.array([size, low_width, n_low_words, len(high_words)], "<i8")
        padding = bytes(4 * (len(high_words) % 2))
        return b"".join(
            [header, packed.astype("<u8"), high_words, ones_before, padding]
        )

    @classmethod
    def over(cls, data: np.ndarray) -> EliasFano:
        """Wrap a buffer produced by ``encode`` without copying it."""
        size, low_width, n_low_words, n_high_words = data[:32].view("<i8").tolist()
        _, low, high, counts = np.split(
            data, np.cumsum([32, 8 * n_low_words, 8 * n_high_words])
        )
        ones_before = counts.view("<u4")[:n_high_words]
        return cls(
            size, low_width, sliding_uint64_view(low), high.view("<u8"), ones_before
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        high = self._select(positions, ones=True) - positions
        return high << self.low_width | self._low(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first entry >= each value and whether it is an exact match."""
        n_zeros = 64 * len(self.high_words) - self.size
        high = values >> self.low_width
        low = values & (2**self.low_width - 1)
        out_of_range = high >= n_zeros
        high = np.minimum(high, n_zeros - 1)
        # Entries with the same high bits form a bucket delimited by two zeros.
        end = self._select(high, ones=False) - high
        first = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        first[out_of_range] = self.size
        active = np.flatnonzero(first < end)
        last = end.copy()
        while len(active):
            middle = (first[active] + last[active]) >> 1
            is_less = self._low(middle) < low[active]
            first[active] = left = np.where(is_less, middle + 1, first[active])
            last[active] = right = np.where(is_less, last[active], middle)
            active = active[left < right]
        return first, (first < end) & (self._low(first) == low)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_pos = positions * self.low_width
        return self.low_bits[bit_pos >> 3].view(np.int64) >> (bit_pos & 7) & (
            2**self.low_width - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1 bit (0 bit if ``ones`` is false) at each zero-based rank."""
        word_ranks = self._counts[ones]
        index = np.searchsorted(word_ranks, ranks, "right") - 1
        words = self.high_words[index] if ones else ~self.high_words[index]
        ranks, offset = (ranks - word_ranks[index]).astype(np.uint8), np.zeros(
            len(ranks), np.uint8
        )
        for width in (32, 16, 8):
            low_popcount = np.bitwise_count(words & (2**width - 1))
            in_upper_half = (ranks >= low_popcount).view(np.uint8)
            ranks -= low_popcount * in_upper_half
            offset += width * in_upper_half
            words >>= width * in_upper_half
        return (
            64 * index + offset + _SET_BITS[(words & 0xFF).view(np.int64) * 8 + ranks]
        )

    @cached_property
    def _counts(self) -> tuple[np.ndarray, np.ndarray]:
        ones = self.ones_before.astype(np.int64)
        return 64 * np.arange(len(ones)) - ones, ones
