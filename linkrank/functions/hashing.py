"""Hash-based ids and reproducible random draws.

Draws are a hash of a seed and the identity of whatever is drawn for, so they do not depend on
partitioning, row order or task retries, and a recomputed partition gives the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**53: a 53-bit integer divided by it is a uniform double in [0, 1).
_TWO_53 = float(2**53)


def label_id(label: Column) -> Column:
    """A 64-bit vertex id that depends on the label text alone."""
    return F.xxhash64(label)


def unit_draw(seed: int, stream: int, *identity: Column) -> Column:
    """A uniform double in [0, 1) for ``identity`` under ``seed``.

    ``stream`` separates independent draws made for the same identity.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(stream).cast("bigint"), *identity)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def index_draw(seed: int, stream: int, n: Column, *identity: Column) -> Column:
    """A uniform integer in [0, n) for ``identity`` under ``seed``; ``n`` must be positive."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(stream).cast("bigint"), *identity)
    return F.pmod(h, n)
