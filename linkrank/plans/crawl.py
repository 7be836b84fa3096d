"""Jobs over the crawl graph: the ``links`` table, optionally with the ``vertex_info`` registry.

Every job takes the session and the folder holding the tables and returns a DataFrame. The
crawl graph has one edge per ``links`` row with a resolved target; repeated rows and self-loops
count, and the vertices are the edge endpoints (plus the registry where a job says so).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators import graph as g
from linkrank.operators.dynamic import pagerank_until_tolerance
from linkrank.operators.layout import LinkGraph
from linkrank.operators.pagerank import DAMPING, POWER, STATIC, iterate_ranks
from linkrank.plans import sql_text as _sql
from linkrank.sources.tables import crawl_edges, load, registry_ids

STEPS = 10


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return crawl_edges(load(spark, folder, "links"))


def crawl_graph(spark: SparkSession, folder: str, *, with_registry: bool = False) -> LinkGraph:
    """The prepared crawl graph; with the registry, isolated registered vertices are included."""
    extra = registry_ids(load(spark, folder, "vertex_info")) if with_registry else None
    return LinkGraph.build(_edges(spark, folder), extra)


# --- structure -------------------------------------------------------------------------------


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vertices of the crawl graph."""
    return g.vertices(_edges(spark, folder))


def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct vertices of the crawl graph."""
    return g.vertex_count(_edges(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows leaving each vertex."""
    return g.out_degrees(_edges(spark, folder))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows arriving at each vertex; exposes hub pages."""
    return g.in_degrees(_edges(spark, folder))


def dangling_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices without any outgoing edge."""
    return g.dangling_vertices(_edges(spark, folder))


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The hyperlink matrix: each edge row weighted by one over its source's out-degree."""
    return g.transition_matrix(_edges(spark, folder))


def out_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted out-neighbour list of every vertex, repeats kept, empty for dangling vertices."""
    return g.out_neighbors(_edges(spark, folder))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: size, dangling and source-only vertices, loops, repeats, extremes."""
    return g.graph_summary(load(spark, folder, "links").select("src", "dst"))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex counts per out-degree and per in-degree value, zero included."""
    return g.degree_distribution(_edges(spark, folder))


def isolated_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Registered pages that take part in no resolved link."""
    registry = load(spark, folder, "vertex_info").select(F.col("vertex_id").alias("id"), "url")
    return g.isolated_vertices(_edges(spark, folder), registry)


def unregistered_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Graph vertices missing from the registry, with their degrees."""
    registry = registry_ids(load(spark, folder, "vertex_info"))
    return g.unregistered_endpoints(_edges(spark, folder), registry)


def top_in_degree_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most linked-to pages with their registered addresses."""
    top = g.top_by(g.in_degrees(_edges(spark, folder)), "in_degree", 100)
    return _with_url(spark, folder, top).select("position", "id", "in_degree", "url")


def _with_url(spark: SparkSession, folder: str, top: DataFrame) -> DataFrame:
    registry = load(spark, folder, "vertex_info").select(F.col("vertex_id").alias("id"), "url")
    # ``top`` holds at most a hundred rows: a broadcast of proven size.
    found = registry.join(F.broadcast(top.select("id")), "id")
    return top.join(found, "id", "left")


def build_graph_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the vertex table (with degrees) and edge table of the registry plus crawl graph.

    ``out/vertices`` holds (id, registered, out_degree, in_degree) and ``out/edges`` (src, dst).
    Returns the vertex table read back.
    """
    edges = _edges(spark, folder)
    table = g.degree_table(edges, registry_ids(load(spark, folder, "vertex_info")))
    table.write.mode("errorifexists").parquet(f"{out}/vertices")
    edges.write.mode("errorifexists").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/vertices")


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Registry plus crawl graph with each vertex's degrees, written under the scratch root."""
    return build_graph_tables(spark, folder, storage.new_run_folder(spark, "graph"))


# --- ranking ---------------------------------------------------------------------------------


def pagerank_power(spark: SparkSession, folder: str) -> DataFrame:
    """Ten damped power-iteration steps, dangling rank spread evenly; values sum to N."""
    return iterate_ranks(crawl_graph(spark, folder), POWER, steps=STEPS, damping=DAMPING).ranks


def pagerank_power_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The same power iteration on the probability scale; values sum to 1."""
    return iterate_ranks(crawl_graph(spark, folder), POWER, steps=STEPS, scale="probability").ranks


def pagerank_static(spark: SparkSession, folder: str) -> DataFrame:
    """Ten static steps where dangling rank leaks away, rescaled once to sum to N."""
    return iterate_ranks(crawl_graph(spark, folder), STATIC, steps=STEPS).ranks


def pagerank_power_all_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Power iteration over the registry plus crawl graph; isolated pages get a rank too."""
    return iterate_ranks(crawl_graph(spark, folder, with_registry=True), POWER, steps=STEPS).ranks


def registry_graph_static_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Static iteration over the registry plus crawl graph."""
    return iterate_ranks(crawl_graph(spark, folder, with_registry=True), STATIC, steps=STEPS).ranks


def pagerank_converged(spark: SparkSession, folder: str, tolerance: float = 0.001) -> DataFrame:
    """Power iteration until no vertex moves by ``tolerance`` or more (sum-to-N scale)."""
    run = iterate_ranks(crawl_graph(spark, folder), POWER, steps=100, tolerance=tolerance)
    return run.ranks.select("id", "value", F.lit(run.steps).cast("int").alias("steps"))


def power_iteration_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per step of ten: dangling mass used, largest and Euclidean change, and the total."""
    run = iterate_ranks(crawl_graph(spark, folder), POWER, steps=STEPS, track_change=True)
    return spark.createDataFrame(
        run.trace, "step int, dangling_mass double, max_change double, l2_change double, total double"
    )


def top_ranked_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred highest-ranked pages by ten-step power iteration, with their addresses."""
    top = g.top_by(pagerank_power(spark, folder), "value", 100)
    return _with_url(spark, folder, top).select("position", "id", "value", "url")


def rank_mass_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Total power-iteration rank per registered host; unregistered and NULL hosts form one group."""
    ranks = pagerank_power(spark, folder)
    hosts = load(spark, folder, "vertex_info").select(F.col("vertex_id").alias("id"), "host")
    return (
        ranks.join(hosts, "id", "left")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("vertices"), F.sum("value").alias("rank_sum"))
    )


def pagerank_graph_tolerance(spark: SparkSession, folder: str, tolerance: float = 0.001) -> DataFrame:
    """Delta-propagation PageRank run until no change exceeds ``tolerance``; sums to N."""
    return pagerank_until_tolerance(crawl_graph(spark, folder), tolerance).ranks


def power_ranks_resumable_job(spark: SparkSession, folder: str, state: str, steps: int = STEPS) -> DataFrame:
    """Ten power steps whose iterates are kept in ``state``; a rerun resumes after the last one.

    Every completed iterate is stored with its step number; a run that stopped resumes after
    the last stored step, and the final ranks are written to ``state/ranks``.
    """
    run = iterate_ranks(crawl_graph(spark, folder), POWER, steps=steps, folder=f"{state}/steps", resume=True)
    run.ranks.write.mode("overwrite").parquet(f"{state}/ranks")
    return spark.read.parquet(f"{state}/ranks")


def power_ranks_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """The resumable power ranking, with its state in a folder named after the input and parameters.

    The name follows path, size and modification time of every file, so changed input starts afresh.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = load(spark, folder, "links").select(file.alias("file")).distinct()
    state = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    key = hashlib.sha1(repr((POWER, DAMPING, STEPS, *state)).encode()).hexdigest()[:16]
    return power_ranks_resumable_job(spark, folder, f"{storage.scratch_root(spark)}/linkrank/resumable-{key}")


# --- reference SQL (DuckDB) ------------------------------------------------------------------


VERTICES_SQL = f"SELECT src AS id FROM ({_sql.CRAWL_EDGES}) UNION SELECT dst FROM ({_sql.CRAWL_EDGES})"
VERTEX_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({VERTICES_SQL})"
OUT_DEGREES_SQL = f"SELECT src AS id, count(*)::BIGINT AS out_degree FROM ({_sql.CRAWL_EDGES}) GROUP BY src"
IN_DEGREES_SQL = f"SELECT dst AS id, count(*)::BIGINT AS in_degree FROM ({_sql.CRAWL_EDGES}) GROUP BY dst"
DANGLING_VERTICES_SQL = f"SELECT id FROM ({VERTICES_SQL}) WHERE id NOT IN (SELECT src FROM links WHERE dst IS NOT NULL)"
TRANSITION_MATRIX_SQL = f"""
SELECT e.src, e.dst, 1.0::DOUBLE / d.d AS weight
FROM ({_sql.CRAWL_EDGES}) e JOIN (SELECT src, count(*) AS d FROM ({_sql.CRAWL_EDGES}) GROUP BY src) d ON e.src = d.src
"""
OUT_NEIGHBORS_SQL = f"""
SELECT v.id, coalesce(n.neighbors, []::BIGINT[]) AS neighbors
FROM ({VERTICES_SQL}) v
LEFT JOIN (SELECT src, list(dst ORDER BY dst) AS neighbors FROM ({_sql.CRAWL_EDGES}) GROUP BY src) n ON v.id = n.src
"""
DEGREE_TABLE_SQL = f"""
SELECT id, bool_or(reg) AS registered, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM (
  SELECT src AS id, false AS reg, 1 AS o, 0 AS i FROM ({_sql.CRAWL_EDGES})
  UNION ALL SELECT dst, false, 0, 1 FROM ({_sql.CRAWL_EDGES})
  UNION ALL SELECT vertex_id, true, 0, 0 FROM vertex_info
) GROUP BY id
"""
BUILD_GRAPH_SQL = DEGREE_TABLE_SQL
GRAPH_SUMMARY_SQL = f"""
WITH e AS ({_sql.CRAWL_EDGES}),
per AS (SELECT id, sum(o) AS o, sum(i) AS i FROM (
  SELECT src AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e) GROUP BY id)
SELECT (SELECT count(*) FROM per)::BIGINT AS vertices,
       (SELECT count(*) FROM e)::BIGINT AS edges,
       (SELECT count(*) FROM per WHERE o = 0)::BIGINT AS dangling,
       (SELECT count(*) FROM per WHERE i = 0)::BIGINT AS no_in_edge,
       (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS self_loops,
       ((SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)))::BIGINT AS duplicate_rows,
       coalesce((SELECT max(o) FROM per), 0)::BIGINT AS max_out_degree,
       coalesce((SELECT max(i) FROM per), 0)::BIGINT AS max_in_degree,
       (SELECT count(*) FROM links WHERE dst IS NULL)::BIGINT AS null_dst_rows
"""
DEGREE_DISTRIBUTION_SQL = f"""
WITH e AS ({_sql.CRAWL_EDGES}),
per AS (SELECT id, sum(o) AS o, sum(i) AS i FROM (
  SELECT src AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e) GROUP BY id)
SELECT 'out' AS direction, o::BIGINT AS degree, count(*)::BIGINT AS vertices FROM per GROUP BY o
UNION ALL
SELECT 'in', i::BIGINT, count(*)::BIGINT FROM per GROUP BY i
"""
ISOLATED_VERTICES_SQL = f"""
SELECT vertex_id AS id, url FROM vertex_info WHERE vertex_id NOT IN ({VERTICES_SQL})
"""
UNREGISTERED_ENDPOINTS_SQL = f"""
SELECT id, out_degree, in_degree FROM ({DEGREE_TABLE_SQL}) WHERE NOT registered
"""
TOP_IN_DEGREE_VERTICES_SQL = f"""
SELECT row_number() OVER (ORDER BY t.in_degree DESC, t.id)::INTEGER AS position, t.id, t.in_degree, r.url
FROM (SELECT * FROM ({IN_DEGREES_SQL}) ORDER BY in_degree DESC, id LIMIT 100) t
LEFT JOIN vertex_info r ON r.vertex_id = t.id
"""
PAGERANK_POWER_SQL = _sql.ranks_sql("power")
PAGERANK_POWER_PROBABILITY_SQL = _sql.ranks_sql("power", scale="probability")
PAGERANK_STATIC_SQL = _sql.ranks_sql("static")
PAGERANK_POWER_ALL_VERTICES_SQL = _sql.ranks_sql("power", extra_vertices=_sql.REGISTRY_IDS)
REGISTRY_GRAPH_STATIC_RANKS_SQL = _sql.ranks_sql("static", extra_vertices=_sql.REGISTRY_IDS)
POWER_ITERATION_TRACE_SQL = _sql.trace_sql()
PAGERANK_CONVERGED_SQL = _sql.converged_sql()
TOP_RANKED_VERTICES_SQL = f"""
SELECT row_number() OVER (ORDER BY t.value DESC, t.id)::INTEGER AS position, t.id, t.value, r.url
FROM (SELECT * FROM ({PAGERANK_POWER_SQL}) ORDER BY value DESC, id LIMIT 100) t
LEFT JOIN vertex_info r ON r.vertex_id = t.id
"""
RANK_MASS_BY_HOST_SQL = f"""
SELECT r.host, count(*)::BIGINT AS vertices, sum(p.value) AS rank_sum
FROM ({PAGERANK_POWER_SQL}) p LEFT JOIN vertex_info r ON r.vertex_id = p.id GROUP BY r.host
"""
