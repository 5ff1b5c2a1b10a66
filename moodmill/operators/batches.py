"""NumPy utilities for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Use a dense lookup table if it needs at most this many cells per stored entry.
DENSE_RATIO = 16
# Use dense multiplication for a column shared by more than this fraction of row pairs.
DENSE_PAIR_SHARE = 0.002

ArrowColumn = pa.Array | pa.ChunkedArray
Lookup = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an array column."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def flatten_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in an array column."""
    return np.asarray(pc.list_parent_indices(column)), np.asarray(
        pc.list_flatten(column)
    )


def pack_lists(column: pa.Array, dtype: np.dtype) -> pa.Array:
    """Serialize an array column to a binary column, storing the elements as ``dtype``."""
    entries = np.asarray(pc.list_flatten(column)).astype(dtype)
    offsets = np.append(0, np.cumsum(pc.list_value_length(column))) * dtype.itemsize
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(entries)]
    return pa.Array.from_buffers(pa.binary(), len(column), buffers)


def unpack_lists(column: ArrowColumn, dtype: np.dtype) -> pa.ListArray:
    """Deserialize the output of ``pack_lists`` into a column of integer arrays."""
    packed = column.to_pylist()
    offsets = np.cumsum([0, *map(len, packed)]) // dtype.itemsize
    entries = np.frombuffer(b"".join(packed), dtype)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries.astype(np.int32))


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, which must be valid as NumPy's bounds check is skipped."""
    return values.take(indices, mode="clip")


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def group_positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer to its positions, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


@dataclass
class SparseRows:
    """Sparse row vectors in a CSR-like layout; ``counts`` holds the number of entries per row."""

    counts: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_arrow(
        cls, indices: ArrowColumn, weights: ArrowColumn, width: int
    ) -> SparseRows:
        arrays = (
            pc.list_value_length(indices),
            pc.list_flatten(indices),
            pc.list_flatten(weights),
        )
        return cls(*map(np.asarray, arrays), width)

    def __len__(self) -> int:
        return len(self.counts)

    def dot(self, other: SparseRows) -> np.ndarray:
        """Compute the dot product of every row with every row of ``other``.

        Only frequent columns are densified; entries in rare columns are multiplied pairwise.
        """
        left_counts, right_counts = (
            np.bincount(rows.indices, minlength=self.width) for rows in (self, other)
        )
        is_dense = left_counts * right_counts > DENSE_PAIR_SHARE * len(self) * len(
            other
        )
        products = self._columns(is_dense) @ other._columns(is_dense).T

        is_sparse = ~is_dense & (left_counts > 0)
        left = np.flatnonzero(is_sparse[self.indices])
        right = np.flatnonzero(is_sparse[other.indices])
        right = right[np.argsort(other.indices[right])]
        match_counts = right_counts[self.indices[left]]
        ends = np.cumsum(right_counts * is_sparse)[self.indices[left]]
        left = np.repeat(left, match_counts)
        right = right[
            np.repeat(ends - np.cumsum(match_counts), match_counts)
            + np.arange(len(left))
        ]
        flat_indices = self.row_of_entry[left] * len(other) + other.row_of_entry[right]
        np.add.at(
            products.reshape(-1), flat_indices, self.values[left] * other.values[right]
        )
        return products

    def _columns(self, column_mask: np.ndarray) -> np.ndarray:
        selected = np.flatnonzero(column_mask[self.indices])
        dense_indices = np.cumsum(column_mask) - 1
        matrix = np.zeros((len(self), column_mask.sum()))
        matrix[self.row_of_entry[selected], dense_indices[self.indices[selected]]] = (
            self.values[selected]
        )
        return matrix

    def project(self, axes: np.ndarray) -> np.ndarray:
        """Compute the dot product of every row with each axis."""
        products = (self.values * axis[self.indices] for axis in axes)
        return np.column_stack(
            [np.bincount(self.row_of_entry, p, len(self)) for p in products]
        )

    def lookup(self, selected_columns: np.ndarray) -> Lookup:
        """Build a lookup by row and column index. Queried columns must be in ``selected_columns``."""
        is_selected = np.bincount(selected_columns, minlength=self.width) > 0
        n_cells = len(self) * (is_selected.sum() + 1)
        if n_cells <= DENSE_RATIO * (len(self.values) + len(self)):
            # All unselected columns map to the first column of the table.
            column_start = np.cumsum(is_selected) * is_selected * len(self)
            table = np.zeros(n_cells, self.values.dtype)
            table[column_start[self.indices] + self.row_of_entry] = self.values
            return lambda rows, columns: table[column_start[columns] + rows]

        stored_keys = np.append(
            self.row_of_entry * self.width + self.indices, len(self) * self.width
        )
        values = np.append(self.values, 0)

        def binary_search(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            query_keys = rows * self.width + columns
            positions = np.searchsorted(stored_keys, query_keys)
            return np.where(stored_keys[positions] == query_keys, values[positions], 0)

        return binary_search

    @cached_property
    def row_of_entry(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.counts)
