"""Exact selection of the first rows in an order, for tables that no single task should sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import stored

SECTIONS = 16  # parts that one counting job cuts the range of a threshold into: four halvings


def among_first(rows: DataFrame, order: list[Column], wanted: int) -> Column:
    """A condition that holds for exactly the ``wanted`` first rows of a stored table.

    ``order`` lists bigint expressions without nulls, smallest first; together they must tell all
    rows apart. Each one's threshold is found by bisection: jobs that only count.
    """
    if wanted <= 0:
        return F.lit(False)
    chosen, tied = F.lit(False), F.lit(True)
    for value in order:
        within = rows.filter(tied)
        low, high = within.agg(F.min(value), F.max(value)).first()
        while low < high:
            step = (high - low) // SECTIONS + 1
            cuts = list(range(low + step - 1, high, step))
            counts = within.agg(*[F.count_if(value <= F.lit(cut)) for cut in cuts]).first()
            passed = sum(count < wanted for count in counts)
            low, high = cuts[passed - 1] + 1 if passed else low, cuts[passed] if passed < len(cuts) else high
        before, upto = within.agg(F.count_if(value < F.lit(low)), F.count_if(value <= F.lit(low))).first()
        chosen, tied = chosen | (tied & (value < F.lit(low))), tied & (value == F.lit(low))
        if upto == wanted:
            return chosen | tied
        wanted -= before
    raise ValueError("the order leaves ties")


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in the order, from 1, as column ``name``.

    Rows are dealt out by ranges of the order and sorted within them, so no task sees them all.
    """
    at = f"{name}_at"
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn(at, F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(at, 33)  # such an id holds the partition above 33 bits for the row in it
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))  # one row per partition
    place = F.col("start") + F.col(at).bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.join(F.broadcast(starts), part == F.col("part")).withColumn(name, place).drop(at, "part", "start")
