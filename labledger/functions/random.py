"""Seeded, partition-independent random values keyed by row content.

``rand(seed)`` depends on how rows fall into partitions, so a re-run on a
different cluster would give other rows.  Hashing the seed, a salt naming the
draw and the row's key instead gives the same value for the same row on any
cluster and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """Uniform double in [0, 1) from a 64-bit hash of (seed, salt, keys)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_open(seed: int, salt: str, *keys: Column) -> Column:
    """Uniform double in (0, 1], safe to take a logarithm of."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(1.0)) / F.lit(_TWO_POW_53)


def rounded(u: Column, n: int) -> Column:
    """R(n): round(u * n) with ties to even, an integer from 0 to n."""
    return F.bround(u * F.lit(float(n))).cast("int")


def pick(values: list, u: Column) -> Column:
    """A value of the literal list chosen uniformly by ``u`` in [0, 1)."""
    idx = F.floor(u * F.lit(len(values))).cast("int")
    return F.get(F.array(*[F.lit(v) for v in values]), idx)
