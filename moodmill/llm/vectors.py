"""Validation for the vector operators, which expect an integer ``vec_id`` and an ``embedding`` array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_valid_vector() -> Column:
    """Check that a row has a non-null id and a nonzero embedding with only finite values."""
    return expr(
        "vec_id IS NOT NULL AND embedding IS NOT NULL"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        " AND exists(embedding, x -> x != 0)"
    )
