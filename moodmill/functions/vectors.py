"""Sparse vectors stored as two array columns: ascending ``indices`` and their ``weights``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from moodmill.functions.sql import added, sql_literal, quote_identifier


def interpolate(start: str, end: str, fraction: str) -> Column:
    """Linearly interpolate by ``fraction`` between two structs of ``indices`` and ``weights``.

    Returns an array of ``(key, value)`` structs sorted by key, with every index in either vector.
    """
    return expr(
        f"""sort_array(map_entries(map_zip_with(
                map_from_arrays({start}.indices, {start}.weights),
                map_from_arrays({end}.indices, {end}.weights),
                (i, a, b) -> coalesce(a, 0D) + {fraction} * (coalesce(b, 0D) - coalesce(a, 0D)))))"""
    )


def squared_distances(
    columns: Sequence[str], points: Sequence[Sequence[float]]
) -> Column:
    """Return an array of squared Euclidean distances from the columns to a small set of points."""
    distances = (
        added(
            f"({quote_identifier(name)} - {sql_literal(x)}) * ({quote_identifier(name)} - {sql_literal(x)})"
            for name, x in zip(columns, point, strict=True)
        )
        for point in points
    )
    return expr(f"cast(array({', '.join(distances)}) AS array<double>)")
