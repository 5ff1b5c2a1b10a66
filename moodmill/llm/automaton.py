"""Byte-level deterministic finite automata (DFAs) compiled from sets of regular expressions.

Patterns may use literals, character classes, groups, alternation, quantifiers and the ``i`` flag
for ASCII letters. Anchors, lookarounds and backreferences need context beyond the automaton's
state and are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _compiler, _parser

import numpy as np

# This byte never matches a pattern and never occurs in valid UTF-8.
SEPARATOR = 0xFF
START = 0
LANE_BYTES = 512


@dataclass(frozen=True)
class DFA:
    """A DFA with transition table ``moves[state, byte]``.

    Bit ``n`` of ``accepts[state]`` is set if the state accepts pattern ``n``.
    """

    moves: np.ndarray
    accepts: np.ndarray

    @classmethod
    def anchored(cls, pattern: bytes) -> DFA:
        """Build a DFA that accepts at the end of each match anchored at the first input byte."""
        nfa = _NFA([pattern], backwards=False)
        return cls(*_minimise_dfa(*nfa.subsets(restart=False)))

    @classmethod
    def searching_backwards(cls, patterns: Sequence[bytes]) -> DFA:
        """Build a DFA that reads text in reverse and accepts at the start of each match."""
        nfa = _NFA(patterns, backwards=True)
        return cls(*_minimise_dfa(*nfa.subsets(restart=True)))

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return a bitmask of the patterns accepted after each byte.

        The input is split into lanes that are scanned in lockstep, each speculatively from the
        start state. Each lane is then rescanned until its states converge with the speculative ones.
        """
        n_lanes = -(-len(data) // LANE_BYTES)
        transitions = self.moves.ravel().astype(np.int32) << 8
        lanes = np.pad(data, (0, n_lanes * LANE_BYTES - len(data))).reshape(
            n_lanes, LANE_BYTES
        )
        lane_states = np.empty((LANE_BYTES, n_lanes), np.int32)
        state = np.full(n_lanes, START, np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            state = lane_states[step] = transitions.take(state + column)
        states = lane_states.T.ravel()[: len(data)]
        pending_indices = np.arange(LANE_BYTES, len(data), LANE_BYTES)
        while len(pending_indices):
            corrected_states = transitions[
                states[pending_indices - 1] + data[pending_indices]
            ]
            changed = corrected_states != states[pending_indices]
            states[pending_indices] = corrected_states
            pending_indices = (
                pending_indices[changed & (pending_indices + 1 < len(data))] + 1
            )
        return self.accepts.take(states >> 8)

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if there is none."""
        transitions, accepts, is_sink = self._as_lists
        state, end = START, start
        for position in range(start, len(data)):
            state = transitions[state][data[position]]
            if accepts[state]:
                end = position + 1
            elif is_sink[state]:
                break
        return end

    @cached_property
    def _as_lists(self) -> tuple[list, list, list]:
        is_sink = (self.moves == np.arange(len(self.moves))[:, None]).all(axis=1)
        return self.moves.tolist(), self.accepts.tolist(), is_sink.tolist()


class _NFA:
    """A nondeterministic finite automaton. Node ``n`` is the accepting state of pattern ``n``."""

    def __init__(self, patterns: Sequence[bytes], backwards: bool):
        if len(patterns) > 64:
            raise ValueError("One automaton holds at most 64 patterns.")
        self.backwards = backwards
        self.n_patterns = len(patterns)
        self.free_moves: list[list[int]] = [[] for _ in patterns]
        self.byte_moves: dict[int, tuple[np.ndarray, int]] = {}
        trees = [_parser.parse(pattern) for pattern in patterns]
        if any(tree.getwidth()[0] == 0 for tree in trees):
            raise ValueError("A pattern must not match the empty text.")
        self.entries = [
            self._chain(tree, end, tree.state.flags) for end, tree in enumerate(trees)
        ]

    def subsets(self, restart: bool) -> tuple[np.ndarray, np.ndarray]:
        """Build DFA tables by subset construction. With ``restart``, matches may start anywhere."""
        byte_nodes = list(self.byte_moves)
        byte_masks = np.array([self.byte_moves[node][0] for node in byte_nodes])
        # Equivalent bytes share one column; the table is expanded to all 256 bytes on return.
        byte_classes, byte_to_class = np.unique(byte_masks, axis=1, return_inverse=True)
        nodes_by_class = [
            {byte_nodes[n] for n in np.flatnonzero(column)} for column in byte_classes.T
        ]
        target_closures = {
            node: self._closure([self.byte_moves[node][1]]) for node in byte_nodes
        }
        states = [self._closure(self.entries)]
        state_ids = {states[0]: START}
        restart_nodes = states[0] if restart else frozenset()
        transitions = []
        for state in states:
            targets = [
                restart_nodes.union(*(target_closures[node] for node in state & nodes))
                for nodes in nodes_by_class
            ]
            for target in targets:
                if state_ids.setdefault(target, len(states)) == len(states):
                    states.append(target)
            transitions.append([state_ids[target] for target in targets])
        accept_masks = [
            sum(1 << node for node in state if node < self.n_patterns)
            for state in states
        ]
        accepts = np.array(accept_masks, np.min_scalar_type(2**self.n_patterns - 1))
        return np.array(transitions)[:, byte_to_class.ravel()], accepts

    def _closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, pending = set(), list(nodes)
        while pending:
            if (node := pending.pop()) not in visited:
                visited.add(node)
                pending += self.free_moves[node]
        return frozenset(visited)

    def _node(self, *epsilon_targets: int) -> int:
        self.free_moves.append(list(epsilon_targets))
        return len(self.free_moves) - 1

    def _chain(self, items: Sequence, next_node: int, flags: int) -> int:
        """Add a sequence of regex items leading to ``next_node`` and return its entry node."""
        for item in items if self.backwards else reversed(items):
            next_node = self._item(item, next_node, flags)
        return next_node

    def _item(self, item: tuple, next_node: int, flags: int) -> int:
        opcode, argument = item
        if opcode.name in ("LITERAL", "NOT_LITERAL", "IN", "ANY"):
            node = self._node()
            self.byte_moves[node] = _build_byte_mask(item, flags), next_node
            return node
        if opcode.name == "SUBPATTERN":
            _, flags_on, flags_off, body = argument
            return self._chain(body, next_node, (flags | flags_on) & ~flags_off)
        if opcode.name == "BRANCH":
            return self._node(
                *(self._chain(branch, next_node, flags) for branch in argument[1])
            )
        if opcode.name == "MAX_REPEAT":
            return self._repeat(*argument, next_node, flags)
        raise ValueError(f"A finite automaton cannot express {opcode.name}.")

    def _repeat(
        self, min_count: int, max_count: int, body: Sequence, next_node: int, flags: int
    ) -> int:
        entry_node = self._node(next_node)
        if max_count == _parser.MAXREPEAT:
            self.free_moves[entry_node].append(self._chain(body, entry_node, flags))
        else:
            for _ in range(max_count - min_count):
                entry_node = self._node(next_node, self._chain(body, entry_node, flags))
        for _ in range(min_count):
            entry_node = self._chain(body, entry_node, flags)
        return entry_node


def _build_byte_mask(item: tuple, flags: int) -> np.ndarray:
    """Return a 256-element mask of the bytes matched by a single-character regex item."""
    matcher = _compiler.compile(_parser.SubPattern(_parser.State(), [item]), flags)
    return np.array(
        [n != SEPARATOR and bool(matcher.match(bytes([n]))) for n in range(256)]
    )


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states by running partition refinement until it converges."""
    distinct_transitions = np.unique(transitions, axis=1)
    classes = np.unique(accepts, return_inverse=True)[1]
    n_classes = 0
    while True:
        signatures = np.column_stack([classes, classes[distinct_transitions]])
        _, representatives, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        # Order the classes by their first member so the start state stays at index 0.
        classes = np.argsort(np.argsort(representatives))[classes.ravel()]
        if len(representatives) == n_classes:
            representatives = np.sort(representatives)
            return (
                classes[transitions[representatives]].astype(
                    np.min_scalar_type(n_classes)
                ),
                accepts[representatives],
            )
        n_classes = len(representatives)
