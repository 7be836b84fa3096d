"""The prepared form of a graph that the iterative operators run on.

Preparing once and iterating many times is what makes the loops cheap:

* Repeated edge rows collapse into pairs ``(src, dst, mult)``. Ranking only needs the edge-row
  count per pair, so a group of copies, however large, becomes one row.
* A source with many distinct targets is split into ``fanout`` sub-keys ``part``, which are ranges
  of a hash of the target, so a key of the pair table holds about ``split`` pairs at most. The pair table is
  hash-partitioned on ``(src, part)`` and persisted; each step only shuffles the rank vector
  (replicated ``fanout`` times for hot sources) to meet it, never the edges.
* Both tables have as many partitions as the pairs need. Every step runs a task for each, so on a small graph
  needless ones would take most of the time.
* The vertex table ``(id, out_degree, fanout)`` is hash-partitioned on ``id`` and persisted, so
  joining the aggregated in-flow (shuffled on ``dst``) back to every vertex needs no further
  exchange.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank import storage

# Largest number of distinct targets kept under one (src, part) key of the pair table.
DEFAULT_SPLIT = 50_000
# Pairs per partition, as long as that makes no more partitions than the session's shuffles have.
PAIRS_PER_PARTITION = 50_000


# Values of the hash that orders the targets of a source.
PLACES = 2**31


def place(target: Column) -> Column:
    """The fixed place of a target among those of any source, in [0, PLACES); ties go by id."""
    return F.shiftrightunsigned(F.xxhash64(target), 33)


# Parts over which the edges of each source are spread for a search.
SPREAD = 4


class Trails:
    """Edges (src, dst and others) kept in place for a search, whose steps then only shuffle what they send.

    The edges of a source lie in SPREAD parts, so those of a hub are never all in one task. Nothing that
    grows with the graph is broadcast: that would pass it through the driver at every step.
    """

    def __init__(self, edges: DataFrame):
        most = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        nparts = min(most, 1 + edges.count() // PAIRS_PER_PARTITION)
        part = F.pmod(F.xxhash64("dst"), F.lit(SPREAD)).cast("int")
        self.edges = edges.withColumn("part", part).repartition(nparts, "src", "part").persist(StorageLevel.MEMORY_AND_DISK)

    def follow(self, rows: DataFrame) -> DataFrame:
        """Every row of ``rows`` (id and others) once per edge that leaves its ``id``, which becomes ``src``."""
        parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
        return self.edges.join(rows.withColumnRenamed("id", "src").withColumn("part", parts).hint("shuffle_hash"), ["src", "part"])

    def release(self) -> None:
        self.edges.unpersist()


def release_with(owner: object, *tables: DataFrame) -> None:
    """Drop persisted tables once nothing refers to ``owner``; readers left then recompute them."""
    for table in tables:
        weakref.finalize(owner, table.unpersist).atexit = False


@dataclass
class LinkGraph:
    """A directed multigraph prepared for iteration.

    ``vertices``: id, out_degree (edge rows leaving the vertex), fanout (sub-keys of its pairs).
    ``pairs``: src, part, dst, mult (edge rows from src to dst).
    ``n``: vertex count; ``dangling``: vertices without out-edges; ``edges``: edge rows.
    """

    vertices: DataFrame
    pairs: DataFrame
    n: int
    dangling: int
    edges: int
    split: int

    def __post_init__(self) -> None:
        release_with(self, self.vertices, self.pairs)

    @classmethod
    def build(
        cls,
        edges: DataFrame,
        extra_vertices: DataFrame | None = None,
        *,
        split: int = DEFAULT_SPLIT,
        partitions: int | None = None,
    ) -> LinkGraph:
        """Prepare ``edges`` (src, dst), one row per edge, with optional isolated ``extra_vertices`` (id).

        With a column ``mult``, a row stands for that many edges.
        The vertices are the edge endpoints plus ``extra_vertices``.
        """
        spark = edges.sparkSession
        # Read and collapse the input once; every table below is derived from these pairs.
        # They are stored under a path of their own, so nothing persisted below is ever taken for
        # a later reading of the same input.
        rows = F.sum("mult") if "mult" in edges.columns else F.count(F.lit(1))
        raw_pairs = storage.stored(edges.groupBy("src", "dst").agg(rows.alias("mult")), "pairs")
        most = int(spark.conf.get("spark.sql.shuffle.partitions"))
        nparts = partitions or min(most, 1 + raw_pairs.count() // PAIRS_PER_PARTITION)
        per_src = raw_pairs.groupBy("src").agg(
            F.sum("mult").alias("out_degree"), F.count(F.lit(1)).alias("targets")
        )
        per_src = per_src.select(
            "src", "out_degree", F.greatest(F.lit(1), F.ceil(F.col("targets") / F.lit(split))).cast("int").alias("fanout")
        )
        # Read back from a table, the degrees are shuffled on their own, and adaptive execution can
        # split the pairs of a hub in the join below.
        per_src = storage.stored(per_src, "degrees")
        ids = raw_pairs.select(F.col("src").alias("id")).union(raw_pairs.select(F.col("dst").alias("id")))
        if extra_vertices is not None:
            ids = ids.union(extra_vertices.select("id"))
        ids = ids.distinct()
        vertices = (
            ids.join(per_src, ids.id == per_src.src, "left")
            .select(
                "id",
                F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                F.coalesce("fanout", F.lit(1)).alias("fanout"),
            )
            .repartition(nparts, "id")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        pairs = (
            raw_pairs.join(per_src.select("src", "fanout"), "src")
            .select(
                "src",
                F.floor(place(F.col("dst")) * F.col("fanout") / F.lit(PLACES)).cast("int").alias("part"),
                "dst",
                "mult",
            )
            .repartition(nparts, "src", "part")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        totals = vertices.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling"),
            F.coalesce(F.sum("out_degree"), F.lit(0)).alias("edges"),
        ).first()
        pairs.count()
        return cls(vertices, pairs, int(totals["n"]), int(totals["dangling"]), int(totals["edges"]), split)

    def release(self) -> None:
        """Drop the persisted tables."""
        self.vertices.unpersist()
        self.pairs.unpersist()
