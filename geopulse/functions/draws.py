"""Reproducible pseudo-random draws as Column expressions.

A draw depends only on a seed, a purpose label and a row identity, so the same
seed gives the same rows however the work is partitioned. xxhash64 runs inside
generated code, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def hash64(seed: int, purpose: str, *cols: Column) -> Column:
    """A 64-bit hash of (seed, purpose, cols)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def uniform01(seed: int, purpose: str, *cols: Column) -> Column:
    """A DOUBLE uniform in [0, 1) from the top 53 bits of the hash."""
    return F.shiftrightunsigned(hash64(seed, purpose, *cols), 11).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, purpose: str, bound: Column | int, *cols: Column) -> Column:
    """A BIGINT uniform in [0, bound)."""
    b = bound if isinstance(bound, Column) else F.lit(int(bound))
    return F.floor(uniform01(seed, purpose, *cols) * b).cast("long")
