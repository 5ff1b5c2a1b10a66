"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The sample consists of the positions whose remainder modulo ``PERIOD`` is in ``DIFFERENCE_COVER``.
For any two positions, some shift smaller than ``PERIOD`` moves both into the sample. Once the
sample suffixes are ranked, two suffixes with the same first ``PERIOD`` bytes can be ordered by
comparing two ranks, regardless of the length of their common prefix. Suffixes can therefore be
sorted one bucket at a time, using memory for only the sample and one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from moodmill.llm.arrays import sliding_uint64_view, find_run_ends, flag_run_starts

PERIOD = 64
# Every remainder modulo 64 is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
SUFFIXES_PER_BUCKET = 2**16


def _build_shift_table() -> np.ndarray:
    remainders = np.arange(PERIOD)
    is_in_cover = np.isin((remainders[:, None] + remainders) % PERIOD, DIFFERENCE_COVER)
    return (is_in_cover[:, None] & is_in_cover).argmax(axis=2)


SHIFTS = _build_shift_table()
COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts an arbitrary subset of a text's suffixes."""

    def __init__(self, text: np.ndarray):
        n_periods = len(text) // PERIOD + 2
        padded = np.pad(text, (0, (n_periods + 1) * PERIOD - len(text)))
        self._words = sliding_uint64_view(padded, ">")
        self._prefixes = np.ndarray(
            (n_periods * PERIOD,), f"S{PERIOD}", padded, strides=(1,)
        )
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample(
            (np.arange(n_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        )

    def buckets(
        self, starts: np.ndarray, max_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array for ``starts`` in buckets of at most ``max_size`` suffixes."""
        pending = [starts]
        while pending:
            starts = pending.pop()
            if len(starts) <= max_size:
                yield self._resolve_ties(*self._sort_by_prefix(starts))
                continue
            candidates = np.unique(self._random.choice(starts, 31))
            splitter = self._resolve_ties(*self._sort_by_prefix(candidates))[
                len(candidates) // 2
            ]
            is_before = self._precede(starts, splitter)
            pending += [starts[~is_before], starts[is_before]]

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the suffix pairs whose first ``length`` bytes are equal."""
        match_indices = np.arange(len(left))
        for offset in range(0, length, 8):
            diff_bits = (
                self._words[left[match_indices] + offset]
                ^ self._words[right[match_indices] + offset]
            )
            match_indices = match_indices[
                diff_bits >> 8 * max(offset + 8 - length, 0) == 0
            ]
        return match_indices

    def _sort_by_prefix(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first ``PERIOD`` bytes and flag where that prefix changes."""
        first_words = self._words[starts].astype(np.uint64)
        order = np.argsort(first_words)
        starts = starts[order]
        is_run_start = flag_run_starts(first_words[order])
        tied = np.flatnonzero(_is_tied(is_run_start))
        prefixes = self._prefixes[starts[tied]]
        order = np.argsort(prefixes, kind="stable")
        starts[tied], is_run_start[tied] = starts[tied[order]], flag_run_starts(
            prefixes[order]
        )
        return starts, is_run_start

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling.

        This works because a sample position shifted by ``PERIOD`` is also in the sample.
        """
        sorted_sample, is_run_start = self._sort_by_prefix(sample)
        order = _to_sample_index(sorted_sample)
        ranks = np.empty(len(sample), np.int64)
        step = len(DIFFERENCE_COVER)
        while True:
            ranks[order] = np.cumsum(is_run_start)
            tied = np.flatnonzero(_is_tied(is_run_start))
            if not len(tied):
                return ranks
            next_indices = order[tied] + step
            # On a tie, the shorter suffix sorts first.
            next_ranks = np.where(
                next_indices < len(ranks),
                ranks.take(next_indices, mode="clip"),
                len(ranks) - next_indices,
            )
            keys = (ranks[order[tied]] << 32) + next_ranks
            key_order = np.argsort(keys)
            order[tied], is_run_start[tied] = order[tied[key_order]], flag_run_starts(
                keys[key_order]
            )
            step *= 2

    def _rank_gaps(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare equal-prefix suffixes by sample rank; negative means ``left`` sorts first."""
        shift = SHIFTS[left % PERIOD, right % PERIOD]
        left_rank, right_rank = (
            self._ranks[_to_sample_index(positions + shift)]
            for positions in (left, right)
        )
        return left_rank - right_rank

    def _precede(self, starts: np.ndarray, splitter: int) -> np.ndarray:
        is_before = np.zeros(len(starts), bool)
        tied = np.arange(len(starts))
        for offset in range(0, PERIOD, 8):
            words = self._words[starts[tied] + offset]
            splitter_word = self._words[splitter + offset]
            is_before[tied] = words < splitter_word
            tied = tied[words == splitter_word]
        is_before[tied] = self._rank_gaps(starts[tied], splitter) < 0
        return is_before

    def _resolve_ties(self, starts: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Break ties by quicksorting on sample ranks, vectorized across all equal-prefix runs."""
        indices = np.arange(len(starts))
        while (tied := _is_tied(is_run_start)).any():
            indices = indices[tied]
            is_run_start = is_run_start[tied]
            run_ids = np.cumsum(is_run_start) - 1
            run_starts = np.flatnonzero(is_run_start)
            pivots = starts[
                indices[
                    self._random.integers(
                        run_starts, find_run_ends(is_run_start)[run_starts]
                    )
                ]
            ]
            keys = 3 * run_ids + np.sign(
                self._rank_gaps(starts[indices], pivots[run_ids])
            )
            order = np.argsort(keys, kind="stable")
            starts[indices], is_run_start = starts[indices[order]], flag_run_starts(
                keys[order]
            )
        return starts


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))


def _to_sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(DIFFERENCE_COVER) + COVER_INDEX[positions % PERIOD]
