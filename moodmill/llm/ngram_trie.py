"""An n-gram trie with levels encoded as Elias-Fano sequences (Pibiri and Venturini, 2017).

Each level stores the child word ids of every node in the previous level, and monotone *pointers*
to where each node's children start. To make the ids monotone too, each is offset by the last
value before its sibling group. A child lookup then takes a single successor search.

Each trie is stored as one Arrow file. On a local file system it is memory-mapped, so workers on
the same machine share its pages; from an object store it is read in its compressed form.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from moodmill.llm.arrays import lengths_to_offsets, flag_run_starts
from moodmill.llm.elias_fano import EliasFano

NOT_FOUND = -1
LOOKUPS_PER_BATCH = 2**15


def encode_levels(ngrams: np.ndarray) -> dict[str, bytes]:
    """Encode trie levels from sorted, distinct n-grams, given as one row per word position."""
    levels = {}
    is_parent_start = flag_run_starts(np.zeros(ngrams.shape[1], bool))
    for depth, words in enumerate(ngrams):
        is_node_start = is_parent_start | flag_run_starts(words)
        word_ids = words[is_node_start]
        is_group_start = is_parent_start[is_node_start]
        pointers = np.append(np.flatnonzero(is_group_start), len(word_ids))
        bases = lengths_to_offsets(word_ids[pointers[1:] - 1] + 1)[:-1]
        # The leading zero is the base of the first group; the values are strictly increasing.
        values = np.append(0, np.repeat(bases, np.diff(pointers)) + word_ids + 1)
        levels[f"words{depth}"] = EliasFano.encode(values)
        if depth:
            levels[f"pointers{depth}"] = EliasFano.encode(pointers)
        is_parent_start = is_node_start
    return levels


def write_trie(uri: str, sections: Mapping[str, bytes]) -> None:
    """Write a trie to a temporary file and rename it, so that task retries are idempotent."""
    filesystem, path = _locate(uri)
    table = pa.table({name: [content] for name, content in sections.items()})
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write(table)
    filesystem.move(temp_path, path)


@dataclass(frozen=True)
class Trie:
    """The sections of a trie file: its encoded levels and any per-node values."""

    sections: Mapping[str, np.ndarray]

    @classmethod
    def open(cls, uri: str) -> Trie:
        filesystem, path = _locate(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        reader = pa.ipc.open_file(
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        batch = reader.get_batch(0)
        return cls(
            {
                name: np.frombuffer(batch[name][0].as_buffer(), np.uint8)
                for name in batch.column_names
            }
        )

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the node index of each n-gram prefix within its level, or ``NOT_FOUND``.

        Adjacent n-grams share the lookup of a common prefix, so sorted input is fastest.
        """
        prefix_nodes = np.empty(ngrams.shape, np.int32)
        parents = np.zeros(ngrams.shape[1], np.int32)
        for depth, words in enumerate(ngrams):
            level = EliasFano.over(self.sections[f"words{depth}"])
            pointers = (
                EliasFano.over(self.sections[f"pointers{depth}"]) if depth else None
            )
            is_run_start = flag_run_starts(parents, words)
            contexts = parents[is_run_start].astype(np.int64)
            target_words = words[is_run_start]
            nodes = np.full(len(target_words), NOT_FOUND)
            valid_idx = np.flatnonzero(contexts != NOT_FOUND)
            for start in range(0, len(valid_idx), LOOKUPS_PER_BATCH):
                batch_idx = valid_idx[start : start + LOOKUPS_PER_BATCH]
                nodes[batch_idx] = _find_children(
                    level, pointers, contexts[batch_idx], target_words[batch_idx]
                )
            parents = prefix_nodes[depth] = nodes[np.cumsum(is_run_start) - 1]
        return prefix_nodes


def _find_children(
    level: EliasFano,
    pointers: EliasFano | None,
    contexts: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    base, end = 0, level.size - 1
    if pointers:
        base = level.at(pointers.at(contexts))
        end = pointers.at(contexts + 1)
    position, is_equal = level.successor(base + words + 1)
    return np.where(is_equal & (position <= end), position - 1, NOT_FOUND)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
