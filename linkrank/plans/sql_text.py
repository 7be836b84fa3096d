"""Builders of reference SQL (DuckDB dialect) for the ranking jobs.

Each job module keeps its reference SQL as a top-level constant next to the job; the iterative
ones unroll their steps with these builders. Tables are read as views named after the tables.
"""

from __future__ import annotations

CRAWL_EDGES = "SELECT src, dst FROM links WHERE dst IS NOT NULL"
REGISTRY_IDS = "SELECT vertex_id AS id FROM vertex_info"

# Lines of edge_text under the lenient edge-list grammar, one row per line position.
EDGE_LINE_KINDS = r"""
SELECT source_file, line_no, line, stripped, fields,
       CASE WHEN stripped = '' OR starts_with(stripped, '#') THEN 'skipped'
            WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'edge' ELSE 'bad' END AS kind,
       src, dst,
       CASE WHEN len(fields) < 2 THEN 'one field only'
            WHEN NOT regexp_matches(fields[1], '^[+-]?[0-9]+$') THEN 'source not an integer'
            WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'source beyond 64-bit range'
            WHEN NOT regexp_matches(fields[2], '^[+-]?[0-9]+$') THEN 'target not an integer'
            WHEN TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'target beyond 64-bit range' END AS reason
FROM (
  SELECT *,
         CASE WHEN len(fields) >= 1 AND regexp_matches(fields[1], '^[+-]?[0-9]+$')
              THEN TRY_CAST(fields[1] AS BIGINT) END AS src,
         CASE WHEN len(fields) >= 2 AND regexp_matches(fields[2], '^[+-]?[0-9]+$')
              THEN TRY_CAST(fields[2] AS BIGINT) END AS dst
  FROM (
    SELECT *, regexp_split_to_array(stripped, '[ \t\n\r\f\v]+') AS fields
    FROM (
      SELECT source_file, line_no, any_value(line) AS line,
             regexp_replace(any_value(line), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS stripped
      FROM edge_text GROUP BY source_file, line_no
    )
  )
)
"""

DUMP_EDGES = f"SELECT src, dst FROM ({EDGE_LINE_KINDS}) WHERE kind = 'edge'"

HREF_EDGES = r"""
SELECT src, dst FROM (
  SELECT url AS src, unnest(regexp_extract_all(html, 'href="([^"]*)"', 1)) AS dst
  FROM pages WHERE url IS NOT NULL AND html IS NOT NULL
) WHERE dst <> ''
"""

DAMPING = "0.85::DOUBLE"


def _graph_ctes(edges: str, extra_vertices: str | None) -> list[str]:
    ids = "SELECT src AS id FROM e UNION SELECT dst FROM e"
    if extra_vertices:
        ids += f" UNION SELECT id FROM ({extra_vertices})"
    return [
        f"e AS MATERIALIZED ({edges})",
        "deg AS MATERIALIZED (SELECT src, count(*) AS d FROM e GROUP BY src)",
        f"v AS MATERIALIZED (SELECT ids.id, coalesce(deg.d, 0) AS d FROM ({ids}) ids LEFT JOIN deg ON ids.id = deg.src)",
        "nn AS MATERIALIZED (SELECT count(*)::DOUBLE AS n FROM v)",
        "w AS MATERIALIZED (SELECT e.src, e.dst, 1.0::DOUBLE / deg.d AS w FROM e JOIN deg ON e.src = deg.src)",
    ]


def _step(prev: str, name: str, method: str) -> str:
    inflow = f"SELECT w.dst, sum(r.value * w.w) AS inflow FROM w JOIN {prev} r ON r.id = w.src GROUP BY w.dst"
    if method == "power":
        dangling = f"(SELECT coalesce(sum(r.value), 0) FROM {prev} r JOIN v ON r.id = v.id WHERE v.d = 0)"
        teleport = f"({DAMPING} * {dangling} + 1 - {DAMPING}) / (SELECT n FROM nn)"
    else:
        teleport = f"(1 - {DAMPING})"
    return (
        f"{name} AS MATERIALIZED (SELECT v.id, {DAMPING} * coalesce(s.inflow, 0) + {teleport} AS value "
        f"FROM v LEFT JOIN ({inflow}) s ON s.dst = v.id)"
    )


def chain(method: str, steps: int, prefix: str) -> list[str]:
    """CTEs ``<prefix>0`` .. ``<prefix><steps>`` of power (start 1/N) or static (start 1) iterates."""
    start = "1.0::DOUBLE / (SELECT n FROM nn)" if method == "power" else "1.0::DOUBLE"
    ctes = [f"{prefix}0 AS MATERIALIZED (SELECT id, {start} AS value FROM v)"]
    for k in range(1, steps + 1):
        ctes.append(_step(f"{prefix}{k - 1}", f"{prefix}{k}", method))
    return ctes


def scaled(method: str, prefix: str, k: int, scale: str = "n") -> str:
    """SELECT id, value of iterate ``k`` on the sum-to-N (``n``) or probability scale."""
    it = f"{prefix}{k}"
    n = "(SELECT n FROM nn)" if scale == "n" else "1.0"
    if method == "power":
        return f"SELECT id, value * {n} AS value FROM {it}"
    return f"SELECT id, value * {n} / (SELECT sum(value) FROM {it}) AS value FROM {it}"


def ranks_sql(
    method: str, steps: int = 10, *, edges: str = CRAWL_EDGES, extra_vertices: str | None = None, scale: str = "n"
) -> str:
    """Reference SQL of ``steps``-step power or static ranks (id, value)."""
    ctes = _graph_ctes(edges, extra_vertices) + chain(method, steps, "r")
    return "WITH " + ",\n".join(ctes) + "\n" + scaled(method, "r", steps, scale)


def six_errors_sql(a: str, b: str, group: str = "") -> str:
    """Six comparison metrics of two (id, value) selects, as (metric, value) rows."""
    return f"""
SELECT metric, value FROM (
  SELECT coalesce(max(abs(d)), 0) AS inf_e, sqrt(coalesce(sum(d * d), 0)) AS l2_e,
         coalesce(max(abs(a)), 0) AS a_inf, sqrt(coalesce(sum(a * a), 0)) AS a_l2,
         coalesce(max(abs(b)), 0) AS b_inf, sqrt(coalesce(sum(b * b), 0)) AS b_l2
  FROM (SELECT x.value AS a, y.value AS b, coalesce(x.value, 0) - coalesce(y.value, 0) AS d
        FROM ({a}) x FULL OUTER JOIN ({b}) y ON x.id = y.id)
) CROSS JOIN LATERAL (VALUES
  ('Infinity Error', inf_e),
  ('Euclidean Error', l2_e),
  ('Infinity Error Relative to Matrix', CASE WHEN a_inf <> 0 THEN inf_e / a_inf END),
  ('Euclidean Error Relative to Matrix', CASE WHEN a_l2 <> 0 THEN l2_e / a_l2 END),
  ('Infinity Error Relative to Graph', CASE WHEN b_inf <> 0 THEN inf_e / b_inf END),
  ('Euclidean Error Relative to Graph', CASE WHEN b_l2 <> 0 THEN l2_e / b_l2 END)
) t(metric, value)
"""


def compare_sql(steps: int = 10, *, edges: str = CRAWL_EDGES) -> str:
    """Six errors between ``steps``-step power and static ranks of one graph."""
    ctes = _graph_ctes(edges, None) + chain("power", steps, "p") + chain("static", steps, "s")
    body = six_errors_sql(scaled("power", "p", steps), scaled("static", "s", steps))
    return "WITH " + ",\n".join(ctes) + "\n" + body


def gap_by_step_sql(steps: int = 10) -> str:
    ctes = _graph_ctes(CRAWL_EDGES, None) + chain("power", steps, "p") + chain("static", steps, "s")
    parts = [
        f"SELECT {k}::INTEGER AS k, metric, value FROM ({six_errors_sql(scaled('power', 'p', k), scaled('static', 's', k))})"
        for k in range(1, steps + 1)
    ]
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


def trace_sql(steps: int = 10) -> str:
    ctes = _graph_ctes(CRAWL_EDGES, None) + chain("power", steps, "p")
    parts = []
    for s in range(1, steps + 1):
        parts.append(
            f"""SELECT {s}::INTEGER AS step,
  (SELECT coalesce(sum(r.value), 0) FROM p{s - 1} r JOIN v ON r.id = v.id WHERE v.d = 0) AS dangling_mass,
  (SELECT max(abs(a.value - b.value)) * (SELECT n FROM nn) FROM p{s} a JOIN p{s - 1} b ON a.id = b.id) AS max_change,
  (SELECT sqrt(sum((a.value - b.value) * (a.value - b.value))) * (SELECT n FROM nn)
     FROM p{s} a JOIN p{s - 1} b ON a.id = b.id) AS l2_change,
  (SELECT sum(value) FROM p{s}) AS total"""
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


def converged_sql(tolerance: float = 0.001, max_steps: int = 100) -> str:
    ctes = _graph_ctes(CRAWL_EDGES, None) + chain("power", max_steps, "p")
    changes = "\nUNION ALL\n".join(
        f"SELECT {s} AS s, (SELECT max(abs(a.value - b.value)) * (SELECT n FROM nn) "
        f"FROM p{s} a JOIN p{s - 1} b ON a.id = b.id) AS ch"
        for s in range(1, max_steps + 1)
    )
    ctes.append(f"changes AS MATERIALIZED ({changes})")
    ctes.append(f"first_step AS (SELECT min(s) AS s FROM changes WHERE ch < {tolerance})")
    picks = "\nUNION ALL\n".join(
        f"SELECT {s} AS s, id, value * (SELECT n FROM nn) AS value FROM p{s}" for s in range(1, max_steps + 1)
    )
    return (
        "WITH "
        + ",\n".join(ctes)
        + f"\nSELECT id, value, s::INTEGER AS steps FROM ({picks}) WHERE s = (SELECT s FROM first_step)"
    )
