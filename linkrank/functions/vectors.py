"""Sparse vector algebra on vector tables ``(id, value)``.

An index missing from a table is an entry of 0. Every operation is a join or an aggregate that
Catalyst plans; grouped variants take ``by`` columns so that several vectors stored in one table
(for example one per publication date) are handled in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank import storage


def scale(x: DataFrame, factor: float, by: Sequence[str] = ()) -> DataFrame:
    """``factor * x``; every index is kept, zero entries included."""
    return x.select(*by, "id", (F.col("value") * F.lit(float(factor))).alias("value"))


def _aligned(x: DataFrame, y: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Full outer join of two vectors on the index: columns ``by``, id, x, y (NULL when absent)."""
    left = x.select(*by, "id", F.col("value").alias("x"))
    right = y.select(*by, "id", F.col("value").alias("y"))
    return left.join(right, [*by, "id"], "full_outer")


def add(x: DataFrame, y: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``x + y`` over the union of indices; sums that are zero stay."""
    both = _aligned(x, y, by)
    return both.select(*by, "id", (F.coalesce("x", F.lit(0.0)) + F.coalesce("y", F.lit(0.0))).alias("value"))


def multiply(x: DataFrame, matrix: DataFrame) -> DataFrame:
    """Row vector times sparse matrix: ``y[c] = sum_r x[r] * M[r, c]``.

    ``matrix`` holds entries (src, dst, weight); repeated entries add up. A column without any
    matched entry is absent, not 0. The partial aggregation before the shuffle on ``dst`` means a
    column with a huge number of entries costs one row per map task.
    """
    vec = x.select(F.col("id").alias("src"), F.col("value").alias("x"))
    return (
        vec.join(matrix.select("src", "dst", "weight"), "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("x") * F.col("weight")).alias("value"))
    )


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def l2_norm(x: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``sqrt(sum x^2)``; 0.0 for a vector without entries."""
    return x.groupBy(*by).agg(F.sqrt(_zero_if_null(F.sum(F.col("value") * F.col("value")))).alias("value"))


def inf_norm(x: DataFrame, by: Sequence[str] = (), signed: bool = False) -> DataFrame:
    """Largest absolute entry; with ``signed`` the largest entry itself. 0.0 when empty."""
    entry = F.col("value") if signed else F.abs(F.col("value"))
    return x.groupBy(*by).agg(_zero_if_null(F.max(entry)).alias("value"))


def _difference(both: DataFrame) -> Column:
    return F.coalesce("x", F.lit(0.0)) - F.coalesce("y", F.lit(0.0))


def l2_distance(x: DataFrame, y: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``||x - y||_2`` over the union of indices; 0.0 when both are empty."""
    both = _aligned(x, y, by)
    d = _difference(both)
    return both.groupBy(*by).agg(F.sqrt(_zero_if_null(F.sum(d * d))).alias("value"))


def inf_distance(x: DataFrame, y: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``max |x - y|`` over the union of indices; 0.0 when both are empty."""
    both = _aligned(x, y, by)
    return both.groupBy(*by).agg(_zero_if_null(F.max(F.abs(_difference(both)))).alias("value"))


def normalize(x: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each entry divided by the sum of its vector; NULL entries when that sum is 0."""
    if not by:
        total = x.agg(F.sum("value").alias("total"))
        # One row: a broadcast of a proven size.
        joined = x.crossJoin(F.broadcast(total))
    else:
        # One row per vector. Its size is known once it is stored, and few vectors then need no shuffle of the entries.
        total = storage.stored(x.groupBy(*by).agg(F.sum("value").alias("total")), "vector-totals")
        joined = x.join(total, list(by))
    return joined.select(*by, "id", F.try_divide(F.col("value"), F.col("total")).alias("value"))
