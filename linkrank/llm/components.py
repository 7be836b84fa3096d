"""Connected components of a link table that is too large for one machine.

Large-star and small-star rounds: every node hands its larger neighbours, then its smaller ones, to
the smallest node it knows. The number of links never grows, and a few rounds (logarithmic in the
number of nodes) leave a star around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import stored


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component) for every node that has a link to another; component is the smallest id."""
    edges = stored(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .filter("high > low")
        .distinct(),
        "links",
    )
    state = None
    while True:
        digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        if state == (state := edges.agg(F.count("*"), digest).first()):
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        # Stored, so that both sides are shuffled on their own and the many links of one node can be split.
        least = stored(both.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
        large = (
            both.join(least, "node")
            .filter("other > node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
            .distinct()
        )
        large = stored(large, "large-star")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(least, "high")
            .filter("low > least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least"))
            .distinct()
        )
        edges = stored(small, "small-star")
