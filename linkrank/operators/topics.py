"""PageRank from the viewpoint of topics: walks start anew at the topic's own seed pages only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.iterate import StepStore
from linkrank.operators.layout import LinkGraph
from linkrank.operators.pagerank import DAMPING, check_damping, outflows, with_inflow

# Topics that move over the edges together, as columns of one row per vertex.
AT_ONCE = 8


def topic_ranks(graph: LinkGraph, seeds: DataFrame, *, steps: int = 10, damping: float = DAMPING) -> DataFrame:
    """(topic, id, value) for every topic with ``seeds`` (topic, id) in the graph and every vertex.

    The values of a topic sum to 1. Up to AT_ONCE topics share a pass over the edges, which then sends one row per
    target instead of one for each topic. Rank on vertices without out-edges leaks away.
    """
    damping = check_damping(damping)
    known = storage.stored(seeds.select("topic", "id").distinct().join(graph.vertices.select("id"), "id"), "seeds")
    # One row per topic, of which the result has as many rows as there are vertices.
    sizes = known.where("topic IS NOT NULL").groupBy("topic").agg(F.count("*").alias("seeds")).orderBy("topic").collect()
    ranks = known.sparkSession.createDataFrame([], known.select("topic", "id", F.lit(0.0).alias("value")).schema)
    for first in range(0, len(sizes), AT_ONCE):
        ranks = ranks.union(_moved_together(graph, known, sizes[first : first + AT_ONCE], steps, damping))
    return ranks


def _moved_together(graph: LinkGraph, known: DataFrame, sizes: list[Row], steps: int, damping: float) -> DataFrame:
    """The ranks (topic, id, value) of the topics in ``sizes`` (topic, seeds)."""
    spark = known.sparkSession
    names = [f"rank_{k}" for k in range(len(sizes))]
    own = [F.max(F.when(F.col("topic") == F.lit(row["topic"]), F.lit(1 / row["seeds"]))) for row in sizes]
    zero = F.lit(0.0)
    start = known.groupBy("id").agg(*[F.coalesce(value, zero).alias(f"start_{name}") for value, name in zip(own, names)])
    start = storage.stored(start, "starts")

    store = StepStore(spark, storage.new_run_folder(spark, "topic-ranks"))
    totals = {name: F.sum(name) for name in names}
    columns = [*graph.vertices.columns, *names]
    begin = {name: F.coalesce(F.col(f"start_{name}"), zero) for name in names}
    state, seen = store.save(graph.vertices.join(start, "id", "left").withColumns(begin), 0, totals, columns)
    for step in range(1, steps + 1):
        reached = F.greatest(*names, zero) > 0
        inflow = with_inflow(graph.vertices, outflows(graph, state, names, reached))
        moved = {name: (1 - damping) * begin[name] + damping * F.col(name) for name in names}
        state, seen = store.save(inflow.join(start, "id", "left").withColumns(moved), step, totals, columns)
        store.discard(step - 1)

    rows = [
        F.struct(F.lit(row["topic"]).alias("topic"), (F.col(name) / F.lit(seen[name])).alias("value"))
        for row, name in zip(sizes, names)
    ]
    return state.select("id", F.inline(F.array(*rows))).select("topic", "id", "value")
