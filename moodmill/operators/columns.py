"""Helpers for handling schema drift between data deliveries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit

from moodmill.functions.randomness import DEFAULT_SEED, random_uniform
from moodmill.functions.sql import nan_to_null


class MissingInputError(ValueError):
    """Raised when a job cannot start because required columns or rows are missing."""


@dataclass(frozen=True)
class Uniform:
    """A default value sampled uniformly per row from ``[low, high)``."""

    low: float
    high: float
    whole_numbers: bool = False


def get_existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def get_first_existing_column(df: DataFrame, names: Sequence[str]) -> str:
    """Return the first of ``names`` that is a column of ``df``."""
    existing = get_existing_columns(df, names)
    if not existing:
        raise MissingInputError(
            f"The table has none of the columns {', '.join(names)}."
        )
    return existing[0]


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``MissingInputError`` listing all missing columns, if there are any."""
    columns = set(df.columns)
    missing = [name for name in names if name not in columns]
    if missing:
        raise MissingInputError(f"The table lacks the columns {', '.join(missing)}.")


def ensure_columns(
    df: DataFrame,
    defaults: Mapping[str, object],
    key_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each missing column, filled with its default: a constant or a ``Uniform`` sample."""
    default_columns = {}
    for name, default in defaults.items():
        if name in df.columns:
            continue
        if isinstance(default, Uniform):
            sample = (
                random_uniform(key_col, name, seed) * (default.high - default.low)
                + default.low
            )
            default_columns[name] = floor(sample) if default.whole_numbers else sample
        else:
            default_columns[name] = lit(default)
    return df.withColumns(default_columns) if default_columns else df


def add_products(df: DataFrame, products: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add the named squared and interaction terms, skipping any with a missing input column."""
    columns = set(df.columns)
    return df.selectExpr(
        "*",
        *(
            f"{nan_to_null(left)} * {nan_to_null(right)} AS {name}"
            for name, (left, right) in products.items()
            if left in columns and right in columns
        ),
    )
