"""Vector predicates as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable_vector(c) -> Column:
    """Non-NULL with at least one non-zero value: a vector with a direction."""
    v = _col(c)
    return v.isNotNull() & F.exists(v, lambda x: x != 0)


def is_zero_vector(c) -> Column:
    v = _col(c)
    return v.isNotNull() & F.forall(v, lambda x: x == 0)


def vector_key(c) -> Column:
    """128-bit content hash of a vector (hex), used to score each distinct vector once."""
    v = _col(c)
    return F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(seed), v)), 16, "0") for seed in (1, 2)))
