"""A linear-chain conditional random field (CRF) that tags words using word-shape features.

A word's shape preserves punctuation and replaces each digit with ``9`` and each run of letters
with ``a`` or ``A``. Words are scored on the features of their own and their neighbours' shapes.
Each line of text is one sequence, and all sequences in a batch are processed in lockstep.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from moodmill.llm.arrays import extract_byte_ranges, find_word_bounds

# BIO tagging: 0 is outside any span; for entity kind k, 2k + 1 is the B tag and 2k + 2 the I tag.
OUTSIDE_TAG = 0
ITERATIONS = 120
LEARNING_RATE = 0.2
L2_PENALTY = 0.1
FORBIDDEN_SCORE = -1e4


def _build_shape_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = table[0x80:] = ord("a")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("9")
    return table


BYTE_TO_SHAPE = _build_shape_table().tobytes()


def extract_shape_features(shape: bytes) -> list[bytes]:
    """Return the features of a word shape. The empty shape represents a line boundary."""
    stripped = shape.lstrip(b"\"'<").rstrip(b"\"'>.,;:!?")
    short_shape = re.sub(rb"([a9])\1+", rb"\1", stripped.lower())
    punctuation = short_shape.translate(None, b"a9")
    is_number = b"a" not in short_shape
    return [
        b"any",
        b"shape " + (stripped if is_number else re.sub(rb"9+", b"9", stripped))[:32],
        b"outline " + short_shape[:32],
        b"marks " + bytes(sorted(set(punctuation))),
        b"parts %d %d" % (min(len(punctuation), 4), is_number),
        b"digits %d" % (min(stripped.count(b"9"), 20) if is_number else -1),
    ]


@dataclass(frozen=True)
class SequenceBatch:
    """The word sequences in a batch of texts.

    ``context`` holds the shape ids of each word, the previous word and the next word.
    ``steps[t]`` indexes the t-th word of every sequence that has one, longest sequences first.
    """

    starts: np.ndarray
    ends: np.ndarray
    shapes: list[bytes]
    context: np.ndarray
    steps: list[np.ndarray]

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> SequenceBatch:
        starts, ends = find_word_bounds(data, offsets)
        shapes = _extract_word_shapes(data, offsets).dictionary_encode()
        shape_ids = np.asarray(shapes.indices)
        boundary_id = len(shapes.dictionary)
        line_starts = np.append(offsets, np.flatnonzero(data == ord("\n")))
        bounds = np.unique(np.searchsorted(starts, line_starts))
        context = np.array([shape_ids, np.roll(shape_ids, 1), np.roll(shape_ids, -1)])
        context[1, bounds[:-1]] = context[2, bounds[1:] - 1] = boundary_id

        lengths = np.diff(bounds)
        first_words = bounds[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        steps = [
            first_words[:count] + step
            for step, count in enumerate(active_counts.tolist())
        ]
        return cls(starts, ends, [*shapes.dictionary.to_pylist(), b""], context, steps)


@dataclass(frozen=True)
class ShapeTagger:
    """A CRF with emission ``weights[position, feature, tag]`` and transitions ``moves[tag, next]``.

    There are three context positions. The last feature index is reserved for features unseen in
    training and has zero weight.
    """

    features: Mapping[bytes, int]
    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(cls, batch: SequenceBatch, tags: np.ndarray, n_kinds: int) -> ShapeTagger:
        """Maximise the L2-regularised likelihood of the tags using full-batch Adam."""
        names = sorted(
            {name for shape in batch.shapes for name in extract_shape_features(shape)}
        )
        n_tags = 2 * n_kinds + 1
        tagger = cls(
            {name: index for index, name in enumerate(names)},
            np.zeros((3, len(names) + 1, n_tags)),
            np.zeros((n_tags, n_tags)),
        )
        features = tagger._features_of(batch)
        parameters = tagger.weights, tagger.moves
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, ITERATIONS + 1 if len(tags) else 0):
            gradients = tagger._gradients(batch, features, tags)
            for param, gradient, (mean, mean_square) in zip(
                parameters, gradients, moments
            ):
                gradient += L2_PENALTY * param
                mean += 0.1 * (gradient - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                rms = np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8
                param -= LEARNING_RATE * mean / (1 - 0.9**step) / rms
        return tagger

    def tag(self, batch: SequenceBatch) -> np.ndarray:
        """Return the most likely tags using Viterbi decoding; ties resolve to the lower tag id."""
        tables = self._shape_scores(self._features_of(batch))
        # Compute emission scores once per distinct context, relative to the outside tag.
        context_keys = np.ravel_multi_index(batch.context, [len(batch.shapes)] * 3)
        contexts = pa.array(context_keys).dictionary_encode()
        shapes = np.unravel_index(
            np.asarray(contexts.dictionary), [len(batch.shapes)] * 3
        )
        emissions = sum(table[shape] for table, shape in zip(tables, shapes)).T
        emissions = np.ascontiguousarray(emissions - emissions[OUTSIDE_TAG], np.float32)
        context_ids = np.asarray(contexts.indices)
        penalties = self._barriers().astype(np.float32)
        transitions = (
            self.moves - self.moves[OUTSIDE_TAG, OUTSIDE_TAG] + penalties
        ).astype(np.float32)
        trellis: list[np.ndarray] = []
        for words in batch.steps:
            scores = emissions.take(context_ids[words], axis=1)
            if trellis:
                scores += (
                    trellis[-1][:, None, : len(words)] + transitions[:, :, None]
                ).max(axis=0)
            else:
                scores += penalties[OUTSIDE_TAG, :, None]
            trellis.append(scores)

        tags = np.zeros(len(batch.starts), np.int64)
        next_tags = np.zeros(0, np.int64)
        for words, scores in zip(reversed(batch.steps), reversed(trellis)):
            scores[:, : len(next_tags)] += transitions[:, next_tags]
            next_tags = tags[words] = scores.argmax(axis=0)
        return tags

    def _features_of(self, batch: SequenceBatch) -> np.ndarray:
        unknown_id = len(self.features)
        by_shape = map(extract_shape_features, batch.shapes)
        return np.array(
            [
                [self.features.get(name, unknown_id) for name in names]
                for names in by_shape
            ]
        )

    def _shape_scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[:, features].sum(axis=2)

    def _barriers(self) -> np.ndarray:
        """Return transition penalties that allow an I tag only after a tag of the same kind."""
        tags = np.arange(len(self.moves))
        kinds = (tags - 1) // 2
        is_inside = (tags > 0) & (tags % 2 == 0)
        return np.where(is_inside & (kinds[:, None] != kinds), FORBIDDEN_SCORE, 0.0)

    def _gradients(
        self, batch: SequenceBatch, features: np.ndarray, tags: np.ndarray
    ) -> list:
        """Compute expected minus observed feature counts using scaled forward-backward."""
        tables = self._shape_scores(features)
        scores = sum(table[shapes] for table, shapes in zip(tables, batch.context))
        scores[batch.steps[0]] += self._barriers()[OUTSIDE_TAG]
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.moves + self._barriers())
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for step, words in enumerate(batch.steps):
            if step:
                forward[words] *= forward[words - 1] @ transitions
            scale = forward[words].sum(axis=1, keepdims=True)
            forward[words] /= scale
            emissions[words] /= scale

        transition_gradient = np.zeros_like(transitions)
        for words in reversed(batch.steps[1:]):
            weighted_backward = emissions[words] * backward[words]
            backward[words - 1] = weighted_backward @ transitions.T
            transition_gradient += transitions * (
                forward[words - 1].T @ weighted_backward
            )
            np.subtract.at(transition_gradient, (tags[words - 1], tags[words]), 1)

        residuals = forward * backward - np.eye(len(transitions))[tags]
        weight_gradient = np.zeros_like(self.weights)
        for gradient, shapes in zip(weight_gradient, batch.context):
            by_shape = np.column_stack(
                [np.bincount(shapes, r, len(features)) for r in residuals.T]
            )
            np.add.at(gradient, features, by_shape[:, None])
        return [weight_gradient, transition_gradient]


def _extract_word_shapes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    classes = np.frombuffer(data.tobytes().translate(BYTE_TO_SHAPE), np.uint8)
    keep_mask = np.ones(len(data) + 1, bool)
    keep_mask[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] | 0x20 != ord("a"))
    keep_mask[offsets] = True
    positions = np.flatnonzero(keep_mask[:-1])
    collapsed = classes[positions]
    return extract_byte_ranges(
        collapsed, *find_word_bounds(collapsed, np.searchsorted(positions, offsets))
    )
