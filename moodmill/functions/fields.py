"""Strict parsing of values stored as strings.

Spark's casts are lenient: they trim whitespace and accept ``1d``, ``Infinity`` or a bare
year. Strings are therefore validated against a regex first, and invalid values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from moodmill.functions.sql import sql_literal, quote_identifier

INTEGER_PATTERN = "-?[0-9]++"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]"

PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}

# Value kinds for type inference, ordered from narrowest to widest.
VALUE_KINDS = ("empty", "integer", "decimal", "text")


def _full_match_sql(text_sql: str, pattern: str) -> str:
    return text_sql + " RLIKE " + sql_literal(rf"\A(?:{pattern})\z")


def parse_values(column: str, sql_type: str) -> Column:
    """Parse each string in an array as ``sql_type``; invalid elements become null."""
    if sql_type == "string":
        return col(quote_identifier(column))
    cast_sql = f"try_cast(text AS {sql_type})"
    is_valid = _full_match_sql("text", PATTERNS_BY_TYPE[sql_type])
    values = f"transform({quote_identifier(column)}, text -> if({is_valid}, {cast_sql}, NULL))"
    if sql_type == "double":
        values = f"transform({values}, number -> if(abs(number) < double('inf'), number, NULL))"
    return expr(values)


def infer_value_kind(column: str) -> Column:
    """Return the index in ``VALUE_KINDS`` of the narrowest kind that matches the string."""
    text = quote_identifier(column)
    return expr(
        f"CASE WHEN {text} IS NULL THEN 0 WHEN {_full_match_sql(text, INTEGER_PATTERN)} THEN 1 "
        f"WHEN {_full_match_sql(text, DECIMAL_PATTERN)} THEN 2 ELSE 3 END"
    )


def parse_number_list(column: str) -> Column:
    """Parse a string like ``[0.8, None, 7e-1]`` into an array of doubles.

    ``None`` becomes a null element. Returns null for malformed input or an empty list.
    """
    text = quote_identifier(column)
    element_pattern = f" *+(?:{DECIMAL_PATTERN}|None) *+"
    is_list = _full_match_sql(
        text, rf" *+\[{element_pattern}(?:,{element_pattern})*+\] *+"
    )
    elements = f"split(btrim({text}, ' []'), ',')"
    return expr(
        f"if({is_list}, transform({elements}, entry -> try_cast(entry AS double)), NULL)"
    )
