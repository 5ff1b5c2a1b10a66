"""Deterministic pseudorandom values generated by hashing a row's key.

The same key, salt and seed always produce the same value, so results are stable across task
retries and do not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, pmod, shiftrightunsigned

from moodmill.functions.sql import sql_literal, quote_identifier

DEFAULT_SEED = 42


def random_int64(key: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform random 64-bit integer. Different salts produce independent values."""
    return expr(f"xxhash64({sql_literal(f'{salt}:{seed}')}, {quote_identifier(key)})")


def random_uniform(key: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform random double in ``[0, 1)``."""
    return shiftrightunsigned(random_int64(key, salt, seed), 11) / float(2**53)


def random_index(
    key: str, size: Column | int, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform random integer in ``[1, size]``."""
    return pmod(random_int64(key, salt, seed), size) + 1
