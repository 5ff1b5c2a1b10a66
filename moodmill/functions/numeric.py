"""Row-wise scoring, binning and encoding. Both null and NaN are treated as missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr

from moodmill.functions.sql import added, nan_to_null, sql_literal, quote_identifier


def missing_count(columns: Sequence[str]) -> Column:
    """Count the missing values across the given columns."""
    return expr(added(f"int({nan_to_null(name)} IS NULL)" for name in columns))


def sum_columns(columns: Sequence[str]) -> Column:
    """Sum the columns in the given order, treating missing values as 0."""
    return expr(added(f"coalesce({nan_to_null(name)}, 0D)" for name in columns))


def any_above(columns: Sequence[str], threshold: float) -> Column:
    """Return whether any column exceeds the threshold, ignoring missing values."""
    condition = " OR ".join(
        f"{nan_to_null(name)} > {sql_literal(threshold)}" for name in columns
    )
    return expr(f"coalesce({condition}, false)")


def band(
    column: str, edges: Sequence[float], labels: Sequence[str], upper_closed=False
) -> Column:
    """Return the label of the bin containing each value. Requires one more label than edges.

    A value on an edge goes to the upper bin, or to the lower bin if ``upper_closed`` is set.
    Missing values return null.
    """
    value = nan_to_null(column)
    comparison_op = "<=" if upper_closed else "<"
    cases = " ".join(
        f"WHEN {value} {comparison_op} {sql_literal(edge)} THEN {sql_literal(label)}"
        for edge, label in zip(edges, labels[:-1], strict=True)
    )
    return expr(
        f"CASE {cases} WHEN {value} IS NOT NULL THEN {sql_literal(labels[-1])} END"
    )


def encode(column: str, codes: Mapping, default: str | float | None = None) -> Column:
    """Map each value to its code, using ``default`` for null and unmapped values."""
    cases = " ".join(
        f"WHEN {sql_literal(value)} THEN {sql_literal(code)}"
        for value, code in codes.items()
    )
    return expr(
        f"CASE {quote_identifier(column)} {cases} ELSE {sql_literal(default)} END"
    )


def map_labels(column: str, labels: Mapping[str, str]) -> Column:
    """Map values to their display labels, leaving unmapped values unchanged."""
    return coalesce(encode(column, labels), col(quote_identifier(column)))


def to_double_or_zero(column: str) -> Column:
    """Cast a column to double, replacing missing and non-numeric values with 0."""
    return expr(
        f"coalesce(nanvl(try_cast({quote_identifier(column)} AS double), NULL), 0D)"
    )


def floor_with_tolerance(column: str) -> Column:
    """Floor to a bigint, first rounding to nine decimals to absorb floating-point error."""
    return expr(f"floor(round({quote_identifier(column)}, 9))")


def format_mean_std(mean: str, std: str) -> Column:
    """Format a mean and standard deviation like ``0.7512 ± 0.0130``; null if either is null."""
    mean, std = (
        f"format_number({quote_identifier(name)}, '0.0000')" for name in (mean, std)
    )
    return expr(f"concat({mean}, ' ± ', {std})")
