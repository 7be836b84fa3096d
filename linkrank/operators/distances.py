"""Shortest distances from sets of seeds along weighted edges, for all sets at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.iterate import StepStore
from linkrank.operators.layout import Trails


def seed_distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(topic, id, distance) for every vertex that a seed of the topic leads to, the seeds included.

    ``edges`` holds (src, dst, length) with positive lengths, ``seeds`` (topic, id). Distances are settled in
    buckets of rising width: only vertices whose distance got shorter and lies within the present bucket send it on.
    Few vertices are therefore reached by a long way first and sent again. Of repeated edges the shortest counts.
    """
    spark = edges.sparkSession
    edges = storage.stored(edges.filter("src != dst").groupBy("src", "dst").agg(F.min("length").alias("length")), "lengths")
    width = edges.agg(F.avg("length")).first()[0] or 1.0
    trails = Trails(edges)
    store = StepStore(spark, storage.new_run_folder(spark, "distances"))
    waiting = {"nearest": F.min(F.when(F.col("open"), F.col("distance")))}
    state, seen = store.save(
        seeds.select("topic", "id").distinct().withColumns({"distance": F.lit(0.0), "open": F.lit(True)}), 0, waiting
    )
    step = 0
    while seen["nearest"] is not None:
        step += 1
        sends = F.col("open") & (F.col("distance") <= F.lit(seen["nearest"] + width))
        sent = state.filter(sends).select("topic", "id", "distance")
        offers = trails.follow(sent).groupBy("topic", F.col("dst").alias("id")).agg(F.min(F.col("distance") + F.col("length")).alias("offer"))
        shorter = F.col("offer").isNotNull() & (F.col("distance").isNull() | (F.col("offer") < F.col("distance")))
        joined = state.withColumn("open", F.col("open") & ~sends).join(offers, ["topic", "id"], "full_outer")
        state, seen = store.save(
            joined.select(
                "topic",
                "id",
                F.least("distance", "offer").alias("distance"),
                (shorter | F.coalesce("open", F.lit(False))).alias("open"),
            ),
            step,
            waiting,
        )
        store.discard(step - 1)
    trails.release()
    return state.select("topic", "id", "distance")
