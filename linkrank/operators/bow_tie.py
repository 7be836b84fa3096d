"""The bow tie of a directed graph: its largest strongly connected set and what lies around it.

Every search moves a whole frontier of vertices per step and writes it to the shared scratch folder,
so the number of jobs follows the longest shortest path, never the number of vertices.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.layout import Trails


def _ends(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of ``edges``, as ``id``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _shuffled(ids: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the graph, so that it is never sent to the driver for a broadcast."""
    return ids.hint("shuffle_hash")


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def reached(start: DataFrame, *trails: Trails) -> DataFrame:
    """Ids that a path along any of the ``trails`` leads to from any ``start`` (id), those included."""
    spark = start.sparkSession
    folder = storage.new_run_folder(spark, "reached")
    found, step = start.select("id").distinct(), 0
    while True:
        level = f"{folder}/step={step:05d}"
        found.write.parquet(level)
        frontier = spark.read.schema("id bigint").parquet(level)
        seen = spark.read.schema("id bigint").parquet(folder).select("id")
        if frontier.isEmpty():
            return seen
        ends = [way.follow(frontier).select(F.col("dst").alias("id")) for way in trails]
        ahead = functools.reduce(DataFrame.union, ends).distinct()
        found, step = ahead.join(_shuffled(seen), "id", "left_anti"), step + 1


def smallest_origins(edges: DataFrame) -> DataFrame:
    """(id, origin) for every endpoint: the smallest id that reaches it."""
    trails = Trails(edges)
    moved = state = storage.stored(_ends(edges).select("id", F.col("id").alias("origin")), "origins")
    while True:
        # Only an origin that moved in the last step can move others.
        offered = trails.follow(moved).groupBy(F.col("dst").alias("id")).agg(F.min("origin").alias("offered"))
        moved = storage.stored(
            state.join(_shuffled(offered), "id").filter("offered < origin").select("id", F.col("offered").alias("origin")), "moved-origins"
        )
        if moved.isEmpty():
            trails.release()
            return state
        news = _shuffled(moved.withColumnRenamed("origin", "offered"))
        state = storage.stored(state.join(news, "id", "left").select("id", F.coalesce("offered", "origin").alias("origin")), "origins")


def _without_loose_ends(edges: DataFrame) -> DataFrame:
    """``edges`` less most of those that lie on no cycle: their source is never reached or their target leads nowhere."""
    count = edges.count()
    while True:
        entered = edges.select(F.col("dst").alias("src")).distinct()
        left = edges.select(F.col("src").alias("dst")).distinct()
        kept = edges.join(_shuffled(entered), "src", "left_semi").join(_shuffled(left), "dst", "left_semi")
        edges = storage.stored(kept.select("src", "dst"), "cycles")
        before, count = count, edges.count()
        if count * 10 >= before * 9:
            return edges


def largest_core(edges: DataFrame) -> DataFrame:
    """Ids of the largest set whose members all reach one another; of equal ones, that with the smallest id.

    Vertices with the same smallest origin form a region that holds whole sets only. Going back from
    the origin within its region finds one set in every region at once. What remains is searched again
    while it could still hold a set as large as the best one.
    """
    best_size, best = 1, _ends(edges).agg(F.min("id").alias("id")).filter("id IS NOT NULL")
    best_id = None
    rest = edges.filter("src != dst")
    while True:
        rest = _without_loose_ends(rest)
        if _ends(rest).count() < max(best_size, 2):
            return best
        origins = smallest_origins(rest)
        source, target = (origins.select(F.col("id").alias(end), F.col("origin").alias(f"{end}_origin")) for end in ("src", "dst"))
        inside = storage.stored(
            rest.join(_shuffled(source), "src").join(_shuffled(target), "dst").filter("src_origin = dst_origin").select("src", "dst"), "regions"
        )
        back = Trails(_reversed(inside))
        members = storage.stored(reached(origins.filter("id = origin"), back).join(_shuffled(origins), "id"), "connected-sets")
        back.release()
        sizes = members.groupBy("origin").agg(F.count("*").alias("size"))
        top = sizes.orderBy(F.desc("size"), "origin").first()
        if top["size"] > best_size or (top["size"] == best_size > 1 and top["origin"] < best_id):
            best_size, best_id = top["size"], top["origin"]
            best = members.filter(F.col("origin") == best_id).select("id")
        known = _shuffled(members.select("id"))
        rest = inside.join(known, F.col("src") == F.col("id"), "left_anti").join(known, F.col("dst") == F.col("id"), "left_anti")


def bow_tie_parts(edges: DataFrame) -> DataFrame:
    """(id, part) for every endpoint of ``edges`` (src, dst).

    ``core`` is the largest set whose members all reach one another, ``in`` reaches it, ``out`` is reached
    from it, ``tendril`` hangs on to it in other ways and ``disconnected`` does not.
    """
    edges = storage.stored(edges.select("src", "dst").distinct(), "distinct-edges")
    core = storage.stored(largest_core(edges), "core")
    ahead, back = Trails(edges), Trails(_reversed(edges))
    found = {
        "any": _ends(edges),
        "core": core,
        "in": reached(core, back),
        "out": reached(core, ahead),
        "tendril": reached(core, ahead, back),
    }
    ahead.release()
    back.release()
    tagged = None
    for tag, ids in found.items():
        rows = ids.select("id", F.lit(tag).alias("tag"))
        tagged = rows if tagged is None else tagged.union(rows)
    part = F.lit("disconnected")
    for tag in ("tendril", "out", "in", "core"):
        part = F.when(F.max(F.col("tag") == tag), F.lit(tag)).otherwise(part)
    return tagged.groupBy("id").agg(part.alias("part"))
