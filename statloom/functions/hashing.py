"""Repeatable randomness from row keys.

A hash of the key gives the same draw whatever the partitioning, and again when a lost task is
recomputed. ``rand()`` promises neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(key: str, seed: int) -> Column:
    """The MD5 hex digest of '<seed>:<key>', which any other system can reproduce."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))


def random_bucket(buckets: int | Column, seed: int, *keys: str | Column) -> Column:
    """A whole number from 0 to ``buckets - 1``."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(buckets)).cast("int")


def random_uniform(seed: int, *keys: str | Column) -> Column:
    """A number that is uniform on [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
