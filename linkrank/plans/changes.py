"""The crawl graph over time and under other names: link history, merged addresses, and flow between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators import history, merging
from linkrank.operators.pagerank import DAMPING, POWER, iterate_ranks
from linkrank.plans.crawl import crawl_graph
from linkrank.plans.sql_text import CRAWL_EDGES, ranks_sql
from linkrank.sources.tables import crawl_edges, load

STEPS = 10


def links_as_of(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From when to when each link existed; ``history.links_at`` restores the graph of a date from it.

    The history is written to ``out`` as a table.
    """
    out = out or storage.new_run_folder(spark, "link-history")
    history.link_history(load(spark, folder, "links"), load(spark, folder, "recrawl_links")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merged_addresses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The pages of the crawl graph once vertices with the same address are one; its tables go to ``out``."""
    registry = load(spark, folder, "vertex_info").select(F.col("vertex_id").alias("id"), "url")
    edges = crawl_edges(load(spark, folder, "links"))
    return merging.merged_graph(edges, registry, out or storage.new_run_folder(spark, "merged-pages"))


def rank_flow_between_sites(spark: SparkSession, folder: str) -> DataFrame:
    """How many links lead from each host to each other one, and how much rank they carry; no host is one group."""
    graph = crawl_graph(spark, folder)
    ranks = iterate_ranks(graph, POWER, steps=STEPS).ranks
    hosts = load(spark, folder, "vertex_info").select("host", F.col("vertex_id").alias("id")).filter("host IS NOT NULL")
    share = (F.lit(DAMPING) * F.col("value") / F.col("out_degree")).alias("share")
    senders = graph.vertices.filter("out_degree > 0").join(ranks, "id").join(hosts, "id", "left")
    sent = senders.select(
        F.col("host").alias("from_host"), F.col("id").alias("src"), share, F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("part")
    )
    # Added up per sending host first, a page that very many link to keeps one row for each such host.
    arrived = (
        sent.join(graph.pairs, ["src", "part"])
        .groupBy("from_host", F.col("dst").alias("id"))
        .agg(F.sum("mult").alias("links"), F.sum(F.col("share") * F.col("mult")).alias("rank_flow"))
    )
    flows = arrived.join(hosts, "id", "left").groupBy("from_host", F.col("host").alias("to_host"))
    return storage.stored(
        flows.agg(F.sum("links").cast("bigint").alias("links"), F.sum("rank_flow").alias("rank_flow")), "site-flows"
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------------

LINKS_AS_OF_SQL = """
WITH old AS (SELECT src, dst, min(crawled_at) AS t FROM links WHERE dst IS NOT NULL GROUP BY ALL),
     new AS (SELECT src, dst, min(crawled_at) AS t FROM recrawl_links WHERE dst IS NOT NULL GROUP BY ALL),
     fetched AS (SELECT src, min(crawled_at) AS t FROM recrawl_links GROUP BY ALL)
SELECT src, dst, coalesce(old.t, new.t) AS valid_from, CASE WHEN new.t IS NULL THEN fetched.t END AS valid_to
FROM old FULL JOIN new USING (src, dst) LEFT JOIN fetched USING (src)
"""
MERGED_ADDRESSES_SQL = r"""
WITH nfc AS (SELECT vertex_id AS id, nfc_normalize(url) AS url FROM vertex_info),
cut AS (SELECT id, url, regexp_extract(url, '(?s)^[^/?#]*://[^/?#]*') AS site FROM nfc),
named AS (SELECT id, nullif(translate(site, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                            || substr(url, length(site) + 1), '') AS address FROM cut),
everyone AS (SELECT id FROM named UNION SELECT src FROM links WHERE dst IS NOT NULL UNION SELECT dst FROM links WHERE dst IS NOT NULL),
pages AS (SELECT e.id, n.address, coalesce(min(e.id) FILTER (WHERE n.address IS NOT NULL) OVER (PARTITION BY n.address), e.id) AS page
          FROM everyone e LEFT JOIN named n USING (id)),
sent AS (SELECT src AS id, count(*) AS edges FROM links WHERE dst IS NOT NULL GROUP BY ALL),
got AS (SELECT dst AS id, count(*) AS edges FROM links WHERE dst IS NOT NULL GROUP BY ALL)
SELECT page AS id, any_value(address) AS address, count(*) AS vertices, coalesce(sum(sent.edges), 0)::BIGINT AS out_degree,
       coalesce(sum(got.edges), 0)::BIGINT AS in_degree
FROM pages LEFT JOIN sent USING (id) LEFT JOIN got USING (id) GROUP BY page
"""
RANK_FLOW_BETWEEN_SITES_SQL = f"""
WITH e AS ({CRAWL_EDGES}), d AS (SELECT src, count(*) AS d FROM e GROUP BY src)
SELECT s.host AS from_host, t.host AS to_host, count(*) AS links, sum(0.85::DOUBLE * r.value / d.d) AS rank_flow
FROM e JOIN d USING (src) JOIN ({ranks_sql('power')}) r ON r.id = e.src
LEFT JOIN vertex_info s ON s.vertex_id = e.src LEFT JOIN vertex_info t ON t.vertex_id = e.dst GROUP BY ALL
"""
