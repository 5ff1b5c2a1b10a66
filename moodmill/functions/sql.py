"""Helpers for building Spark SQL fragments.

Expressions over dozens of columns are built as SQL strings: a single call passes the whole
expression to Spark, whereas the Column API makes several JVM calls per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from numbers import Integral


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | float | bool | None) -> str:
    """Format a Python constant as a SQL literal; floats become doubles with no precision loss."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, Integral):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_literal_list(values: Iterable[str | float]) -> str:
    """Format constants as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)


def sql_double_array(values: Iterable[float]) -> str:
    """Build SQL for a large double array from one string, avoiding a plan node per element."""
    values_csv = ",".join(repr(float(value)) for value in values)
    return f"cast(split('{values_csv}', ',') AS array<double>)"


def nan_to_null(name: str) -> str:
    """Build SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quote_identifier(name)}), NULL)"


def added(terms: Iterable[str]) -> str:
    """Build SQL that sums the terms from left to right, or evaluates to 0 if there are none."""
    return "(" + (" + ".join(terms) or "0") + ")"
