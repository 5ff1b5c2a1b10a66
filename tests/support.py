"""Test helpers for writing small study datasets and comparing results."""

from __future__ import annotations

import math
import tracemalloc
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moodmill.equivalent_sql import build_equivalent_sql
from moodmill.operators.staging import literal_table
from moodmill.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_part(
    data_dir: Path, name: str, records: Sequence[Mapping], part: int = 0
) -> None:
    """Write one Parquet part file to a study table, filling missing fields with null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), schema), table_dir / f"{part}.parquet"
    )


def write_study(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables and return the data directory."""
    for name, records in tables.items():
        write_part(data_dir, name, records)
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_equivalent_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named query from ``moodmill.equivalent_sql`` in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.stem in TABLE_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(build_equivalent_sql(name)).to_arrow_table().to_pylist()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows match within float tolerance, ignoring row order but not column order."""

    def sort_key(row: Mapping) -> str:
        return repr(
            [value for value in row.values() if not isinstance(value, (float, list))]
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _is_close(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def make_vectors_df(
    spark: SparkSession, matrix: np.ndarray, labels: Sequence[float]
) -> DataFrame:
    """Convert a matrix to a DataFrame of ``id``, ``label`` and sparse ``indices`` and ``weights``."""
    labels = np.asarray(labels)
    rows = [
        (row_id, label, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for row_id, (row, label) in enumerate(zip(matrix, labels.tolist()))
    ]
    label_type = "double" if labels.dtype.kind == "f" else "int"
    schema = f"id bigint, label {label_type}, indices array<int>, weights array<double>"
    return literal_table(spark, rows, schema)


def to_dense_matrix(rows: Sequence[Mapping], n_features: int) -> np.ndarray:
    """Convert rows with sparse ``indices`` and ``weights`` to a dense matrix."""
    matrix = np.zeros((len(rows), n_features))
    for vector, row in zip(matrix, rows):
        vector[row["indices"]] = row["weights"]
    return matrix


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix."""
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs; ties count as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.sign(score_diffs).mean() + 1) / 2


def measure_peak_memory_mb(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in MiB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()
