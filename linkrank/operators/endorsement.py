"""Hub and authority scores: a good hub links to good authorities, a good authority is linked from good hubs.

Two vectors feed each other over the same edges, forwards and backwards. Both directions have their own prepared
layout, so a hot source and a hot target are each split, and a step only shuffles a vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.iterate import StepStore
from linkrank.operators.layout import LinkGraph


def _passed_on(graph: LinkGraph, vector: DataFrame, scale: float) -> DataFrame:
    """(id, value): for every vertex of ``graph``, the sum of ``vector`` over the edges that arrive at it, over ``scale``."""
    # Held in hash tables, the vectors meet the prepared tables without sorting these at every step.
    sent = graph.vertices.filter("out_degree > 0").select("id", "fanout").join(vector.hint("shuffle_hash"), "id").select(
        F.col("id").alias("src"), (F.col("value") / scale).alias("value"), F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("part")
    )
    moved = graph.pairs.join(sent.hint("shuffle_hash"), ["src", "part"])
    arrived = moved.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("value") * F.col("mult")).alias("value")).hint("shuffle_hash")
    return graph.vertices.select("id").join(arrived, "id", "left").select("id", F.coalesce("value", F.lit(0.0)).alias("value"))


def hub_authority_scores(edges: DataFrame, steps: int = 10) -> DataFrame:
    """(id, hub, authority) for every endpoint of ``edges`` (src, dst), after ``steps`` updates of both.

    The squares of either column add up to 1. Repeated edges count each time. Without edges the result is empty.
    """
    spark = edges.sparkSession
    forwards = LinkGraph.build(edges)
    backwards = LinkGraph.build(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    store = StepStore(spark, storage.new_run_folder(spark, "endorsement"))
    square = {"square": F.sum(F.col("value") * F.col("value"))}
    hub, seen = store.save(forwards.vertices.select("id", F.lit(1.0).alias("value")), 0, square)
    authority = hub
    for step in range(1, steps + 1):
        # Dividing by the last norm keeps the numbers small and changes no proportion.
        authority, seen = store.save(_passed_on(forwards, hub, (seen["square"] or 1.0) ** 0.5), 2 * step - 1, square)
        authority_norm = (seen["square"] or 1.0) ** 0.5
        hub, seen = store.save(_passed_on(backwards, authority, authority_norm), 2 * step, square)
    hub_norm = (seen["square"] or 1.0) ** 0.5
    hub = hub.select("id", (F.col("value") / hub_norm).alias("hub"))
    return hub.join(authority.select("id", (F.col("value") / authority_norm).alias("authority")), "id")
