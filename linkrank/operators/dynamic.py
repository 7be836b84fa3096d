"""Tolerance-driven PageRank by delta propagation, as graph libraries run it dynamically.

Every vertex starts with rank ``1 - alpha`` and an equal pending change. In each round, every
vertex whose rank changed in the previous round by more than ``tol`` sends ``change / d(u)``
along each of its edge rows; a receiver adds ``alpha`` times the sum to its rank, and that
becomes its new change. Vertices that receive nothing keep their state and fall silent. The
rounds stop when no message is sent, and the ranks are rescaled once to sum to ``N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.iterate import StepStore
from linkrank.operators.layout import LinkGraph
from linkrank.operators.pagerank import DAMPING, RankRun, check_damping, outflow

STATE = ["id", "out_degree", "fanout", "rank", "value", "active"]


def pagerank_until_tolerance(
    graph: LinkGraph, tol: float = 0.001, *, damping: float = DAMPING, max_rounds: int = 10_000
) -> RankRun:
    """Ranks (id, value) summing to N once no vertex's change exceeds ``tol``."""
    damping = check_damping(damping, strict=True)
    spark = graph.vertices.sparkSession
    folder = storage.new_run_folder(spark, "dynamic-ranks")
    store = StepStore(spark, folder)
    if graph.n == 0:
        return RankRun(spark.createDataFrame([], "id bigint, value double"), 0, folder)
    reset = 1.0 - damping
    # ``value`` holds the last change; ``active`` marks vertices that changed in the last round.
    state = graph.vertices.select(
        "id", "out_degree", "fanout", F.lit(reset).alias("rank"), F.lit(reset).alias("value"), F.lit(True).alias("active")
    )
    rounds = 0
    total = reset * graph.n
    while True:
        if rounds >= max_rounds:
            raise RuntimeError(f"still changing after {max_rounds} rounds")
        rounds += 1
        messages = outflow(graph, state, "value", where=F.col("active") & (F.col("value") > F.lit(tol)))
        joined = state.join(messages, state["id"] == messages["dst"], "left")
        got = F.col("inflow").isNotNull()
        frame = joined.select(
            "id",
            "out_degree",
            "fanout",
            F.when(got, F.col("rank") + F.lit(damping) * F.col("inflow")).otherwise(F.col("rank")).alias("rank"),
            F.when(got, F.lit(damping) * F.col("inflow")).otherwise(F.col("value")).alias("value"),
            got.alias("active"),
        )
        state, seen = store.save(frame, rounds, {"active": F.count(F.when(F.col("active"), 1)), "total": F.sum("rank")})
        if rounds > 1:
            store.discard(rounds - 1)
        total = float(seen["total"])
        if not seen["active"]:
            break
    ranks = state.select("id", (F.col("rank") * F.lit(graph.n / total)).alias("value"))
    return RankRun(ranks, rounds, folder, n=graph.n, store=store)
