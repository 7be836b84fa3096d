"""Random walks: exact agreement with a plain-Python walk under the same draws, and accuracy."""

import math
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

MASK = (1 << 64) - 1


def spark_xxhash64(*values):
    """Spark's xxhash64 over BIGINT columns: each value hashed with the previous hash as seed."""
    h = 42
    for v in values:
        h = xxhash.xxh64_intdigest(struct.pack("<q", v), seed=h & MASK)
        h = h - (1 << 64) if h >= 1 << 63 else h
    return h


def unit(seed, stream, *ident):
    return ((spark_xxhash64(seed, stream, *ident) & MASK) >> 11) / float(2**53)


def index(seed, stream, n, *ident):
    return spark_xxhash64(seed, stream, *ident) % n


def slots_of(edges, bucket):
    """Per source, the targets in slot order: light pairs, then heavy pairs, each by a hash of the target."""
    from collections import Counter

    pairs = Counter(edges)
    out = {}
    for src in {s for s, _ in edges}:
        mine = [(d, m) for (s, d), m in pairs.items() if s == src]
        mine.sort(key=lambda pair: ((spark_xxhash64(pair[0]) & MASK) >> 33, pair[0]))
        light = [d for d, m in mine if m <= bucket for _ in range(m)]
        heavy = [d for d, m in mine if m > bucket for _ in range(m)]
        out[src] = light + heavy
    return out


def brute_force_visits(edges, walks, seed, bucket, damping=0.85):
    vertices = sorted({v for e in edges for v in e})
    slots = slots_of(edges, bucket)
    visits = {v: walks for v in vertices}
    for origin in vertices:
        for walk in range(walks):
            at, hop = origin, 0
            while at in slots and unit(seed, 0, origin, walk, hop) < damping:
                at = slots[at][index(seed, 1, len(slots[at]), origin, walk, hop)]
                visits[at] += 1
                hop += 1
    return visits


def expected_visits(edges, n, damping=0.85):
    """Exact expected visits per walk: solve x = 1 + alpha * P^T x."""
    import numpy as np

    deg = np.zeros(n)
    for s, _ in edges:
        deg[s] += 1
    p = np.zeros((n, n))
    for s, d in edges:
        p[d, s] += 1.0 / deg[s]
    return list(np.linalg.solve(np.eye(n) - damping * p, np.ones(n)))


# A repeated edge, a self-loop, an id gap, a vertex without in-edges, and one pair with
# enough copies to be laid out in buckets.
MULTI = [(0, 1), (0, 1), (0, 2), (1, 1), (1, 2), (7, 0)]
HEAVY = MULTI + [(2, 7)] * 70 + [(2, 0), (2, 5)]


def test_xxhash_replica_matches_spark(spark):
    got = spark.range(1).select(F.xxhash64(F.lit(5).cast("bigint"), F.lit(-3).cast("bigint"))).first()[0]
    assert got == spark_xxhash64(5, -3)
