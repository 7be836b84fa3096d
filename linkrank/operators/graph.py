"""Graph structure of an edge table ``(src, dst)`` with one row per edge.

Per-vertex facts (degrees, registration) come from one aggregate over a union of tagged rows
instead of chains of joins: each edge row contributes ``(src, out=1)`` and ``(dst, in=1)``, each
registered vertex ``(id, registered)``, and ``groupBy(id)`` adds them up. Partial aggregation
before the shuffle means a hub costs one row per map task, whatever its degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank import storage


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids found at either end of an edge: (id)."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    return ends.distinct()


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row (n): the number of distinct vertices; 0 for no edges."""
    return vertices(edges).agg(F.count(F.lit(1)).alias("n"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows leaving each vertex that has any: (id, out_degree)."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows arriving at each vertex that has any: (id, in_degree)."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def degree_table(edges: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """One row per vertex: id, registered, out_degree, in_degree.

    Vertices are the edge endpoints plus, when given, every id of ``registry`` (id); isolated
    registered vertices get both degrees 0. Without a registry ``registered`` is false.
    """
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    rows = edges.select(F.col("src").alias("id"), F.lit(False).alias("reg"), one.alias("o"), zero.alias("i")).union(
        edges.select(F.col("dst").alias("id"), F.lit(False).alias("reg"), zero.alias("o"), one.alias("i"))
    )
    if registry is not None:
        rows = rows.union(registry.select("id", F.lit(True).alias("reg"), zero.alias("o"), zero.alias("i")))
    return rows.groupBy("id").agg(
        F.max("reg").alias("registered"),
        F.sum("o").alias("out_degree"),
        F.sum("i").alias("in_degree"),
    )


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Vertices that are never the source of an edge: (id). A self-loop is an out-edge."""
    return degree_table(edges).where("out_degree = 0").select("id")


def transition_matrix(edges: DataFrame) -> DataFrame:
    """Each edge row weighted by one over its source's out-degree: (src, dst, weight).

    Repeated rows stay separate, so the weights of every source sum to 1. The degrees are stored
    first: only when both sides are shuffled on their own can adaptive execution split the edges of a
    hot source and replicate its single degree row.
    """
    degrees = storage.stored(edges.groupBy("src").agg(F.count(F.lit(1)).alias("d")), "degrees")
    return edges.join(degrees, "src").select("src", "dst", (F.lit(1.0) / F.col("d")).alias("weight"))


def out_neighbors(edges: DataFrame) -> DataFrame:
    """Every vertex with the targets of its edge rows in ascending order: (id, neighbors).

    Repeated rows repeat in the list and dangling vertices get an empty list. Copies are
    counted before grouping, so each group holds one entry per distinct target.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    lists = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("dst", "mult"))).alias("entries")
    )
    expanded = lists.select(
        "id",
        F.flatten(F.transform("entries", lambda e: F.array_repeat(e["dst"], e["mult"].cast("int")))).alias(
            "neighbors"
        ),
    )
    everyone = vertices(edges)
    return everyone.join(expanded, "id", "left").select(
        "id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")
    )


def graph_summary(edges_with_nulls: DataFrame) -> DataFrame:
    """One-row profile of a link table ``(src, dst)`` whose ``dst`` may be NULL.

    Columns: vertices, edges, dangling, no_in_edge, self_loops, duplicate_rows, max_out_degree,
    max_in_degree, null_dst_rows.
    """
    edges = edges_with_nulls.where(F.col("dst").isNotNull()).select("src", "dst")
    per_vertex = degree_table(edges).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("no_in_edge"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("max_in_degree"),
    )
    rows = edges_with_nulls.agg(
        F.count(F.col("dst")).alias("edges"),
        F.count(F.when(F.col("dst").isNotNull() & (F.col("src") == F.col("dst")), 1)).alias("self_loops"),
        F.count(F.when(F.col("dst").isNull(), 1)).alias("null_dst_rows"),
    )
    pairs = edges.groupBy("src", "dst").agg(F.lit(1).alias("one")).agg(F.count(F.lit(1)).alias("pairs"))
    # Three one-row aggregates: cross joins of proven size.
    joined = per_vertex.crossJoin(F.broadcast(rows)).crossJoin(F.broadcast(pairs))
    return joined.select(
        F.col("vertices").cast("bigint"),
        F.col("edges").cast("bigint"),
        F.col("dangling").cast("bigint"),
        F.col("no_in_edge").cast("bigint"),
        F.col("self_loops").cast("bigint"),
        (F.col("edges") - F.col("pairs")).cast("bigint").alias("duplicate_rows"),
        "max_out_degree",
        "max_in_degree",
        F.col("null_dst_rows").cast("bigint"),
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many vertices have each out-degree and each in-degree, zero included.

    Columns: direction ('out' or 'in'), degree, vertices.
    """
    per_vertex = degree_table(edges)
    both = per_vertex.select(
        F.inline(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        )
    )
    return both.groupBy("direction", F.col("degree").cast("bigint").alias("degree")).agg(
        F.count(F.lit(1)).alias("vertices")
    )


def isolated_vertices(edges: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of ``registry`` whose ``id`` is no endpoint of any edge."""
    return registry.join(vertices(edges), "id", "left_anti")


def unregistered_endpoints(edges: DataFrame, registry: DataFrame) -> DataFrame:
    """Edge endpoints missing from ``registry`` (id), with their degrees."""
    table = degree_table(edges, registry)
    return table.where(~F.col("registered")).select("id", "out_degree", "in_degree")


def top_by(df: DataFrame, value: str, k: int = 100) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties broken by smaller id, with ``position``.

    ``orderBy(...).limit(k)`` plans a per-partition top-k and a merge of at most
    ``k`` rows per partition, so no task ever sees more than that.
    """
    top = df.orderBy(F.col(value).desc(), F.col("id").asc()).limit(k)
    # At most k rows remain, so numbering them in one window partition is bounded.
    w = Window.orderBy(F.col(value).desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)
