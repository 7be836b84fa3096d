"""Jobs over the published rank vectors in ``rank_snapshots``.

Each ``as_of`` date names a sparse vector indexed by ``vertex_id``: NULL scores are absent
entries, exact repeated rows count once and an absent index is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.functions.ordering import rank_correlation
from linkrank.functions import metrics, vectors
from linkrank.operators.graph import top_by
from linkrank.operators.pagerank import DAMPING, pagerank_step as damped_step
from linkrank.plans.crawl import crawl_graph
from linkrank.plans.sql_text import ranks_sql, six_errors_sql
from linkrank.sources.tables import DECEMBER, NOVEMBER, crawl_edges, load, snapshot_entries, snapshot_vector

BY_DATE = ["as_of"]


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "rank_snapshots")


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_entries(_snapshots(spark, folder))


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    """As ``_entries``, with NULL scores, so that a date without any other still has its vector."""
    rows = _snapshots(spark, folder).select("as_of", F.col("vertex_id").alias("id"), F.col("score").alias("value"))
    return rows.dropDuplicates(["as_of", "id"])


def _vector(spark: SparkSession, folder: str, as_of) -> DataFrame:
    return snapshot_vector(_snapshots(spark, folder), as_of)


def vector_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every published vector multiplied by the damping factor."""
    return vectors.scale(_entries(spark, folder), DAMPING, BY_DATE)


def vector_add(spark: SparkSession, folder: str) -> DataFrame:
    """November plus December vector over the union of their indices."""
    return vectors.add(_vector(spark, folder, NOVEMBER), _vector(spark, folder, DECEMBER))


def l2_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean norm of each published vector."""
    return vectors.l2_norm(_scores(spark, folder), BY_DATE)


def inf_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Largest absolute entry of each published vector."""
    return vectors.inf_norm(_scores(spark, folder), BY_DATE)


def inf_norm_signed(spark: SparkSession, folder: str) -> DataFrame:
    """Largest entry of each published vector, without absolute values."""
    return vectors.inf_norm(_scores(spark, folder), BY_DATE, signed=True)


def l2_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance between the November and December vectors."""
    return vectors.l2_distance(_vector(spark, folder, NOVEMBER), _vector(spark, folder, DECEMBER))


def inf_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Largest entry-wise difference between the November and December vectors."""
    return vectors.inf_distance(_vector(spark, folder, NOVEMBER), _vector(spark, folder, DECEMBER))


def vector_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each published vector rescaled to sum to one."""
    return vectors.normalize(_entries(spark, folder), BY_DATE)


def vector_matrix_multiply(spark: SparkSession, folder: str) -> DataFrame:
    """The December vector times the crawl graph's anchor-count matrix."""
    links = load(spark, folder, "links")
    matrix = links.where(F.col("dst").isNotNull() & F.col("weight").isNotNull()).select("src", "dst", "weight")
    # Read back from a table, so that adaptive execution can split the entries of a hot row.
    return vectors.multiply(storage.stored(_vector(spark, folder, DECEMBER), "vector"), matrix)


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """December rank held by the crawl graph's dangling vertices."""
    from linkrank.operators.graph import dangling_vertices
    from linkrank.operators.pagerank import dangling_mass as held

    edges = crawl_edges(load(spark, folder, "links"))
    return held(_vector(spark, folder, DECEMBER), dangling_vertices(edges))


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One damped PageRank update of the December ranks, renormalised over the graph's vertices."""
    graph = crawl_graph(spark, folder)
    x = _vector(spark, folder, DECEMBER).join(graph.vertices.select("id"), "id", "left_semi")
    return storage.stored(damped_step(graph, vectors.normalize(x)), "damped-step")  # while the graph is still prepared


def compare_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The six comparison metrics between the November and December vectors."""
    return metrics.six_errors(_vector(spark, folder, NOVEMBER), _vector(spark, folder, DECEMBER))


def _neighbours(entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs of consecutive dates, and the earlier and the later vector of each pair."""
    dates = entries.select("as_of").distinct()
    # One row per publication date: a small table, numbered in one window partition.
    pairs = dates.select(
        F.col("as_of").alias("from_as_of"),
        F.lead("as_of").over(Window.orderBy("as_of")).alias("to_as_of"),
    ).where(F.col("to_as_of").isNotNull())
    earlier = entries.join(pairs, entries.as_of == pairs.from_as_of).select("from_as_of", "to_as_of", "id", "value")
    later = entries.join(pairs, entries.as_of == pairs.to_as_of).select("from_as_of", "to_as_of", "id", "value")
    return pairs, earlier, later


def snapshot_drift_series(spark: SparkSession, folder: str) -> DataFrame:
    """The six metrics between every published vector and the one published before it."""
    _, earlier, later = _neighbours(_scores(spark, folder))
    return metrics.six_errors(earlier, later, ["from_as_of", "to_as_of"])


def rank_snapshot_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank correlation between every published vector and the one before it.

    It tells whether the order of pages holds, whatever the size of the scores. NULL where a vector is empty.
    """
    pairs, earlier, later = _neighbours(_scores(spark, folder))
    known = F.col("value").isNotNull()
    found = rank_correlation(earlier.where(known), later.where(known), ["from_as_of", "to_as_of"])
    return pairs.join(found, ["from_as_of", "to_as_of"], "left")


def snapshot_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred indices whose score changed most from November to December."""
    old = _vector(spark, folder, NOVEMBER).select("id", F.col("value").alias("old_score"))
    new = _vector(spark, folder, DECEMBER).select("id", F.col("value").alias("new_score"))
    both = old.join(new, "id", "full_outer").withColumn(
        "change", F.coalesce("new_score", F.lit(0.0)) - F.coalesce("old_score", F.lit(0.0))
    )
    ranked = top_by(both.withColumn("magnitude", F.abs("change")), "magnitude", 100)
    return ranked.select("position", "id", "old_score", "new_score", "change")


def power_vs_snapshot_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The six metrics between fresh ten-step power ranks and the December vector."""
    from linkrank.plans.crawl import pagerank_power

    return metrics.six_errors(pagerank_power(spark, folder), _vector(spark, folder, DECEMBER))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

ENTRIES_SQL = "SELECT DISTINCT as_of, vertex_id AS id, score AS value FROM rank_snapshots WHERE score IS NOT NULL"
NOVEMBER_SQL = f"SELECT id, value FROM ({ENTRIES_SQL}) WHERE as_of = DATE '{NOVEMBER.isoformat()}'"
DECEMBER_SQL = f"SELECT id, value FROM ({ENTRIES_SQL}) WHERE as_of = DATE '{DECEMBER.isoformat()}'"

VECTOR_SCALE_SQL = f"SELECT as_of, id, 0.85::DOUBLE * value AS value FROM ({ENTRIES_SQL})"
VECTOR_ADD_SQL = f"""
SELECT coalesce(x.id, y.id) AS id, coalesce(x.value, 0) + coalesce(y.value, 0) AS value
FROM ({NOVEMBER_SQL}) x FULL OUTER JOIN ({DECEMBER_SQL}) y ON x.id = y.id
"""
VECTOR_MATRIX_MULTIPLY_SQL = f"""
SELECT l.dst AS id, sum(x.value * l.weight) AS value
FROM ({DECEMBER_SQL}) x JOIN links l ON l.src = x.id
WHERE l.dst IS NOT NULL AND l.weight IS NOT NULL GROUP BY l.dst
"""
SCORES_SQL = "SELECT DISTINCT as_of, vertex_id AS id, score AS value FROM rank_snapshots"
L2_NORM_SQL = f"SELECT as_of, sqrt(coalesce(sum(value * value), 0)) AS value FROM ({SCORES_SQL}) GROUP BY as_of"
INF_NORM_SQL = f"SELECT as_of, coalesce(max(abs(value)), 0) AS value FROM ({SCORES_SQL}) GROUP BY as_of"
INF_NORM_SIGNED_SQL = f"SELECT as_of, coalesce(max(value), 0) AS value FROM ({SCORES_SQL}) GROUP BY as_of"
L2_DISTANCE_SQL = f"""
SELECT sqrt(coalesce(sum((coalesce(x.value, 0) - coalesce(y.value, 0)) ^ 2), 0)) AS value
FROM ({NOVEMBER_SQL}) x FULL OUTER JOIN ({DECEMBER_SQL}) y ON x.id = y.id
"""
INF_DISTANCE_SQL = f"""
SELECT coalesce(max(abs(coalesce(x.value, 0) - coalesce(y.value, 0))), 0) AS value
FROM ({NOVEMBER_SQL}) x FULL OUTER JOIN ({DECEMBER_SQL}) y ON x.id = y.id
"""
VECTOR_NORMALIZE_SQL = f"""
SELECT e.as_of, e.id, CASE WHEN t.total <> 0 THEN e.value / t.total END AS value
FROM ({ENTRIES_SQL}) e JOIN (SELECT as_of, sum(value) AS total FROM ({ENTRIES_SQL}) GROUP BY as_of) t ON e.as_of = t.as_of
"""
_VERTEX_SQL = "SELECT src AS id FROM links WHERE dst IS NOT NULL UNION SELECT dst FROM links WHERE dst IS NOT NULL"
_DANGLING_SQL = f"SELECT id FROM ({_VERTEX_SQL}) WHERE id NOT IN (SELECT src FROM links WHERE dst IS NOT NULL)"
DANGLING_MASS_SQL = f"""
SELECT coalesce(sum(x.value), 0) AS value FROM ({DECEMBER_SQL}) x WHERE x.id IN ({_DANGLING_SQL})
"""
PAGERANK_STEP_SQL = f"""
WITH e AS (SELECT src, dst FROM links WHERE dst IS NOT NULL),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
v AS (SELECT ids.id, coalesce(deg.d, 0) AS d FROM ({_VERTEX_SQL}) ids LEFT JOIN deg ON ids.id = deg.src),
raw AS (SELECT v.id, coalesce(x.value, 0) AS value FROM v LEFT JOIN ({DECEMBER_SQL}) x ON x.id = v.id),
x AS (SELECT id, CASE WHEN (SELECT sum(value) FROM raw) <> 0 THEN value / (SELECT sum(value) FROM raw) ELSE 0 END AS value FROM raw),
dm AS (SELECT coalesce(sum(x.value), 0) AS dm FROM x JOIN v ON x.id = v.id WHERE v.d = 0),
inflow AS (SELECT e.dst, sum(x.value / deg.d) AS s FROM e JOIN deg ON e.src = deg.src JOIN x ON x.id = e.src GROUP BY e.dst)
SELECT v.id, 0.85::DOUBLE * coalesce(inflow.s, 0) + (0.85::DOUBLE * (SELECT dm FROM dm) + 1 - 0.85::DOUBLE) / (SELECT count(*) FROM v) AS value
FROM v LEFT JOIN inflow ON inflow.dst = v.id
"""
COMPARE_RANKS_SQL = six_errors_sql(NOVEMBER_SQL, DECEMBER_SQL)
SNAPSHOT_DRIFT_SERIES_SQL = f"""
WITH dates AS (SELECT as_of AS from_as_of, lead(as_of) OVER (ORDER BY as_of) AS to_as_of
               FROM (SELECT DISTINCT as_of FROM ({SCORES_SQL}))),
pairs AS (SELECT * FROM dates WHERE to_as_of IS NOT NULL),
j AS (
  SELECT coalesce(a.from_as_of, b.from_as_of) AS from_as_of, coalesce(a.to_as_of, b.to_as_of) AS to_as_of,
         a.value AS a, b.value AS b, coalesce(a.value, 0) - coalesce(b.value, 0) AS d
  FROM (SELECT p.from_as_of, p.to_as_of, e.id, e.value FROM pairs p JOIN ({SCORES_SQL}) e ON e.as_of = p.from_as_of) a
  FULL OUTER JOIN
       (SELECT p.from_as_of, p.to_as_of, e.id, e.value FROM pairs p JOIN ({SCORES_SQL}) e ON e.as_of = p.to_as_of) b
  ON a.from_as_of = b.from_as_of AND a.to_as_of = b.to_as_of AND a.id = b.id),
agg AS (
  SELECT from_as_of, to_as_of, coalesce(max(abs(d)), 0) AS inf_e, sqrt(coalesce(sum(d * d), 0)) AS l2_e,
         coalesce(max(abs(a)), 0) AS a_inf, sqrt(coalesce(sum(a * a), 0)) AS a_l2,
         coalesce(max(abs(b)), 0) AS b_inf, sqrt(coalesce(sum(b * b), 0)) AS b_l2
  FROM j GROUP BY from_as_of, to_as_of)
SELECT from_as_of, to_as_of, metric, value FROM agg CROSS JOIN LATERAL (VALUES
  ('Infinity Error', inf_e),
  ('Euclidean Error', l2_e),
  ('Infinity Error Relative to Matrix', CASE WHEN a_inf <> 0 THEN inf_e / a_inf END),
  ('Euclidean Error Relative to Matrix', CASE WHEN a_l2 <> 0 THEN l2_e / a_l2 END),
  ('Infinity Error Relative to Graph', CASE WHEN b_inf <> 0 THEN inf_e / b_inf END),
  ('Euclidean Error Relative to Graph', CASE WHEN b_l2 <> 0 THEN l2_e / b_l2 END)
) t(metric, value)
"""
SNAPSHOT_RANK_CHANGES_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(change) DESC, id)::INTEGER AS position, id, old_score, new_score, change FROM (
  SELECT coalesce(x.id, y.id) AS id, x.value AS old_score, y.value AS new_score,
         coalesce(y.value, 0) - coalesce(x.value, 0) AS change
  FROM ({NOVEMBER_SQL}) x FULL OUTER JOIN ({DECEMBER_SQL}) y ON x.id = y.id
) ORDER BY abs(change) DESC, id LIMIT 100
"""
POWER_VS_SNAPSHOT_ERRORS_SQL = six_errors_sql(ranks_sql("power"), DECEMBER_SQL)
RANK_SNAPSHOT_CORRELATION_SQL = f"""
WITH dates AS (SELECT as_of AS from_as_of, lead(as_of) OVER (ORDER BY as_of) AS to_as_of
               FROM (SELECT DISTINCT as_of FROM rank_snapshots)),
pairs AS (SELECT * FROM dates WHERE to_as_of IS NOT NULL),
sides AS (
  SELECT from_as_of, to_as_of, id, sum(CASE WHEN as_of = from_as_of THEN value ELSE 0 END) AS a,
         sum(CASE WHEN as_of = to_as_of THEN value ELSE 0 END) AS b
  FROM pairs JOIN ({ENTRIES_SQL}) ON as_of IN (from_as_of, to_as_of) GROUP BY from_as_of, to_as_of, id),
placed AS (
  SELECT *, rank() OVER (PARTITION BY from_as_of ORDER BY a) + (count(*) OVER (PARTITION BY from_as_of, a) - 1) / 2.0 AS pa,
         rank() OVER (PARTITION BY from_as_of ORDER BY b) + (count(*) OVER (PARTITION BY from_as_of, b) - 1) / 2.0 AS pb
  FROM sides)
SELECT p.from_as_of, p.to_as_of, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(pa, pb) END AS correlation
FROM pairs p LEFT JOIN placed USING (from_as_of, to_as_of) GROUP BY p.from_as_of, p.to_as_of
"""
