"""Deterministic PageRank: one damped step, power iteration, static iteration, convergence.

With ``alpha`` the damping factor, ``N`` the vertex count and ``d(u)`` the edge rows leaving
``u`` (sums run over edge rows, so repeated rows weigh more):

* power step: ``pi'(v) = alpha * sum_{u->v} pi(u)/d(u) + (alpha * D + 1 - alpha) / N`` with
  ``D`` the rank held by dangling vertices, so no rank is lost; start ``1/N``.
* static step: ``r'(v) = (1 - alpha) + alpha * sum_{u->v} r(u)/d(u)``; start 1. Rank that reaches
  a dangling vertex leaks away, and the result is rescaled once at the end.

Each step is one join of the rank vector with the persisted pair table, one aggregate on the
target and one co-partitioned join back to the vertex table (see ``layout``). Iterates are
written to a ``StepStore``; the dangling mass for the next step comes from the same job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.iterate import StepStore
from linkrank.operators.layout import LinkGraph

DAMPING = 0.85
STATE_COLUMNS = ["id", "out_degree", "fanout", "value"]

POWER = "power"
STATIC = "static"
# Expected visits of a walk: x'(v) = 1 + alpha * sum_{u->v} x(u)/d(u), start 1. Normalised,
# its limit is the limit of power iteration; it is the target of the random-walk estimates.
VISITS = "visits"


def check_damping(damping: float, *, strict: bool = False) -> float:
    damping = float(damping)
    if not (0.0 <= damping <= 1.0) or (strict and damping >= 1.0):
        raise ValueError(f"damping must be in [0, 1{')' if strict else ']'}, got {damping}")
    return damping


def outflows(graph: LinkGraph, state: DataFrame, values: Sequence[str], where: Column | None = None) -> DataFrame:
    """``inflow(v) = sum_{u->v} x(u)/d(u)`` for each vector ``x`` in the columns ``values`` of ``state``, under its name.

    Only vertices with out-edges send; a hot source is replicated once per sub-key of the pair
    table. Vertices that receive nothing are absent. Several vectors take one pass over the edges.
    """
    senders = state.where(F.col("out_degree") > 0)
    if where is not None:
        senders = senders.where(where)
    shares = senders.select(
        F.col("id").alias("src"),
        *[(F.col(value) / F.col("out_degree")).alias(value) for value in values],
        F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("part"),
    )
    # Held in a hash table, the shares meet the pairs without sorting these at every step.
    return (
        shares.hint("shuffle_hash")
        .join(graph.pairs, ["src", "part"])
        .groupBy("dst")
        .agg(*[F.sum(F.col(value) * F.col("mult")).alias(value) for value in values])
    )


def outflow(graph: LinkGraph, state: DataFrame, value: str = "value", where: Column | None = None) -> DataFrame:
    """The in-flow (dst, inflow) of the one vector in column ``value`` of ``state``."""
    return outflows(graph, state, [value], where).withColumnRenamed(value, "inflow")


def with_inflow(base: DataFrame, inflow: DataFrame) -> DataFrame:
    """``base`` (one row per vertex) left-joined with the in-flow; vertices without any get 0."""
    joined = base.join(inflow.hint("shuffle_hash"), base["id"] == inflow["dst"], "left")
    received = {name: F.coalesce(F.col(name), F.lit(0.0)) for name in inflow.columns if name != "dst"}
    return joined.withColumns(received).drop("dst")


def dangling_mass(ranks: DataFrame, dangling: DataFrame) -> DataFrame:
    """Total of ``ranks`` (id, value) over the ids of ``dangling`` (id); 0.0 when none match."""
    held = ranks.join(dangling.select("id"), "id", "left_semi")
    return held.agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))


def pagerank_step(graph: LinkGraph, x: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One damped power step applied to the vector ``x`` (id, value), given on the probability scale.

    Entries of ``x`` for ids that are not vertices are ignored and missing vertices count as 0.
    The teleport term assumes ``x`` sums to 1, as the step does not renormalise. An empty graph gives no rows.
    """
    damping = check_damping(damping)
    if graph.n == 0:
        return graph.vertices.select("id", F.lit(0.0).alias("value"))
    state = graph.vertices.join(x.select("id", "value"), "id", "left").select(
        "id", "out_degree", "fanout", F.coalesce("value", F.lit(0.0)).alias("value")
    )
    d = state.where(F.col("out_degree") == 0).agg(F.coalesce(F.sum("value"), F.lit(0.0))).first()[0]
    teleport = (damping * float(d) + 1.0 - damping) / graph.n
    nxt = with_inflow(graph.vertices, outflow(graph, state))
    return nxt.select("id", (F.lit(damping) * F.col("inflow") + F.lit(teleport)).alias("value"))


@dataclass
class RankRun:
    """Result of an iterative ranking.

    ``ranks``: (id, value) on the requested scale. ``steps``: steps taken. ``trace``: one dict
    per step with dangling_mass, max_change, l2_change and total when change tracking was on.
    ``folder``: where the iterates live.
    """

    ranks: DataFrame
    steps: int
    folder: str
    trace: list[dict] = field(default_factory=list)
    method: str = POWER
    n: int = 0
    totals: dict[int, float] = field(default_factory=dict)
    store: StepStore | None = None

    def step_ranks(self, step: int, scale: str = "n") -> DataFrame:
        """The iterate of ``step`` on the given scale; the run must have kept its iterates."""
        if self.store is None or step not in self.totals:
            raise ValueError(f"step {step} was not kept")
        factor = float(self.n) if scale == "n" else 1.0
        if self.method != POWER:
            factor /= self.totals[step]
        return self.store.read(step).select("id", (F.col("value") * F.lit(factor)).alias("value"))


def iterate_ranks(
    graph: LinkGraph,
    method: str = POWER,
    *,
    steps: int = 10,
    damping: float = DAMPING,
    scale: str = "n",
    tolerance: float | None = None,
    track_change: bool = False,
    folder: str | None = None,
    resume: bool = False,
    keep_steps: bool = False,
    steps_per_job: int = 1,
) -> RankRun:
    """Run power or static iteration on ``graph``.

    ``steps`` is the step count, or with ``tolerance`` the most steps allowed: the run stops after
    the first step whose largest change, on the sum-to-N scale, is below ``tolerance``, and fails
    if that does not happen within ``steps``. ``scale`` is ``'n'`` (values sum to N) or
    ``'probability'`` (values sum to 1). With ``resume`` the iterates in ``folder`` are kept, and a
    restarted run continues after the last stored step instead of repeating it; ``keep_steps``
    keeps every iterate for ``RankRun.step_ranks``. ``steps_per_job`` steps are planned as one job and
    only the last is stored; power iteration and change tracking need every step.
    """
    if method not in (POWER, STATIC, VISITS):
        raise ValueError(f"unknown method {method!r}")
    if scale not in ("n", "probability"):
        raise ValueError(f"unknown scale {scale!r}")
    damping = check_damping(damping, strict=method != POWER or tolerance is not None)
    spark = graph.vertices.sparkSession
    n = graph.n
    folder = folder or storage.new_run_folder(spark, f"{method}-ranks")
    store = StepStore(spark, folder, durable=resume)
    track_change = track_change or tolerance is not None

    if steps_per_job > 1 and (method == POWER or track_change or keep_steps):
        raise ValueError("this run needs every step, so steps_per_job must be 1")

    if n == 0:
        empty = spark.createDataFrame([], "id bigint, value double")
        return RankRun(empty, 0, folder)

    start_value = 1.0 / n if method == POWER else 1.0
    state = graph.vertices.select("id", "out_degree", "fanout", F.lit(start_value).alias("value"))
    dangling = graph.dangling * start_value
    total = n * start_value
    done = 0
    if resume:
        stored = [s for s in store.completed_steps() if s <= steps]
        if stored:
            done = stored[-1]
            state = store.read(done)
            sums = state.agg(
                F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("value"))), F.lit(0.0)).alias("d"),
                F.sum("value").alias("t"),
            ).first()
            dangling, total = float(sums["d"]), float(sums["t"])

    trace: list[dict] = []
    totals: dict[int, float] = {}
    step = done
    converged = tolerance is None
    while step < steps and not (tolerance is not None and converged):
        ahead = min(steps_per_job, steps - step)
        step += ahead
        if method == POWER:
            teleport = (damping * dangling + 1.0 - damping) / n
        elif method == STATIC:
            teleport = 1.0 - damping
        else:
            teleport = 1.0
        for _ in range(ahead - 1):
            value = F.lit(damping) * F.col("inflow") + F.lit(teleport)
            state = with_inflow(graph.vertices, outflow(graph, state)).select(
                "id", "out_degree", "fanout", value.alias("value")
            )
        base = state if track_change else graph.vertices
        joined = with_inflow(base, outflow(graph, state))
        old = [F.col("value").alias("old_value")] if track_change else []
        frame = joined.select(
            "id",
            "out_degree",
            "fanout",
            (F.lit(damping) * F.col("inflow") + F.lit(teleport)).alias("value"),
            *old,
        )
        metrics = {
            "dangling": F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("value"))), F.lit(0.0)),
            "total": F.sum("value"),
        }
        if track_change:
            change = F.col("value") - F.col("old_value")
            metrics["max_change"] = F.max(F.abs(change))
            metrics["l2_change"] = F.sqrt(F.sum(change * change))
        state_next, observed = store.save(frame, step, metrics, STATE_COLUMNS)
        if track_change:
            to_n = n if method == POWER else 1.0
            trace.append(
                {
                    "step": step,
                    "dangling_mass": dangling,
                    "max_change": float(observed["max_change"]) * to_n,
                    "l2_change": float(observed["l2_change"]) * to_n,
                    "total": float(observed["total"]),
                }
            )
            if tolerance is not None and float(observed["max_change"]) * to_n < tolerance:
                converged = True
        if step > ahead and not keep_steps:
            store.discard(step - ahead)
        dangling, total = float(observed["dangling"]), float(observed["total"])
        totals[step] = total
        state = state_next

    if tolerance is not None and not converged:
        raise RuntimeError(f"no convergence to tolerance {tolerance} within {steps} steps")

    if step == 0:
        final = graph.vertices.select("id", F.lit(1.0 if scale == "n" else 1.0 / n).alias("value"))
        return RankRun(final, 0, folder, trace, method, n, totals, store)
    if method == POWER:
        factor = float(n) if scale == "n" else 1.0
    else:
        factor = (float(n) if scale == "n" else 1.0) / total
    final = state.select("id", (F.col("value") * F.lit(factor)).alias("value"))
    return RankRun(final, step, folder, trace, method, n, totals, store)


def power_and_static(graph: LinkGraph, steps: int = 10, damping: float = DAMPING) -> tuple[DataFrame, DataFrame]:
    """Power ranks and static ranks (id, value) of one graph, both summing to N.

    They are those of two runs of ``iterate_ranks``, but each step moves both vectors over the edges at once.
    """
    damping = check_damping(damping, strict=True)
    spark = graph.vertices.sparkSession
    if graph.n == 0:
        empty = spark.createDataFrame([], "id bigint, value double")
        return empty, empty
    store = StepStore(spark, storage.new_run_folder(spark, "power-and-static-ranks"))
    state = graph.vertices.withColumns({POWER: F.lit(1.0 / graph.n), STATIC: F.lit(1.0)})
    dangling, total = graph.dangling / graph.n, float(graph.n)
    metrics = {
        "dangling": F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col(POWER))), F.lit(0.0)),
        "total": F.sum(STATIC),
    }
    for step in range(1, steps + 1):
        teleport = {POWER: (damping * dangling + 1.0 - damping) / graph.n, STATIC: 1.0 - damping}
        moved = {name: F.lit(damping) * F.col(name) + F.lit(added) for name, added in teleport.items()}
        frame = with_inflow(graph.vertices, outflows(graph, state, [POWER, STATIC])).withColumns(moved)
        state, seen = store.save(frame, step, metrics)
        store.discard(step - 1)
        dangling, total = float(seen["dangling"]), float(seen["total"])
    scales = {POWER: float(graph.n), STATIC: graph.n / total}
    power, static = (state.select("id", (F.col(name) * F.lit(by)).alias("value")) for name, by in scales.items())
    return power, static


def settled_ranks(
    graph: LinkGraph,
    start: DataFrame | None = None,
    *,
    damping: float = DAMPING,
    precision: float = 1e-4,
    steps_per_job: int = 4,
) -> DataFrame:
    """The ranks (id, value) at which power iteration comes to rest, summing to N.

    They are found as expected visits, which settle on the same ranks from any start. ``start`` (id, value)
    can hold ranks of an earlier graph, so that only what changed has to move. The loop ends once no
    value moved by more than ``precision`` of itself in one job of ``steps_per_job`` steps.
    """
    damping = check_damping(damping, strict=True)
    spark = graph.vertices.sparkSession
    if graph.n == 0:
        return spark.createDataFrame([], "id bigint, value double")
    store = StepStore(spark, storage.new_run_folder(spark, "settled-ranks"))
    one = F.lit(1.0)
    state = graph.vertices.withColumn("value", one)
    if start is not None:
        state = storage.stored(graph.vertices.join(start.select("id", "value"), "id", "left"), "start-ranks")
        sums = state.agg(F.sum("value"), F.sum(F.when(F.col("out_degree") == 0, F.col("value")))).first()
        held = (sums[1] or 0.0) / sums[0] if sums[0] else 0.0
        # Ranks at rest are this many times smaller than the expected visits.
        state = state.withColumn("value", F.coalesce(F.col("value") / (damping * held + 1 - damping), one))
    visits = (one + damping * F.col("inflow")).alias("value")
    columns = ["id", "out_degree", "fanout"]
    job, moved = 0, None
    while moved is None or moved > precision:
        job += 1
        before = state.withColumnRenamed("value", "before")
        for _ in range(steps_per_job - 1):
            state = with_inflow(graph.vertices, outflow(graph, state)).select(*columns, visits)
        frame = with_inflow(before, outflow(graph, state)).select(*columns, visits, "before")
        metrics = {"moved": F.max(F.abs(F.col("value") / F.col("before") - 1)), "total": F.sum("value")}
        state, seen = store.save(frame, job, metrics, STATE_COLUMNS)
        store.discard(job - 1)
        moved, total = seen["moved"], seen["total"]
    return state.select("id", (F.col("value") * (graph.n / total)).alias("value"))
