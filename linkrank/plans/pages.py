"""Ranking web addresses by the link graph found in raw page markup (``pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.functions.hashing import label_id
from linkrank.operators.layout import LinkGraph
from linkrank.operators.pagerank import POWER, iterate_ranks
from linkrank.plans.sql_text import HREF_EDGES, ranks_sql
from linkrank.sources.label_lines import assert_no_collisions
from linkrank.sources.markup import href_edges
from linkrank.sources.tables import load

STEPS = 10


def page_href_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-step power ranks of addresses over the href links of every page; sums to N."""
    # The markup is searched once; everything below reads the links found in it.
    edges = storage.stored(href_edges(load(spark, folder, "pages")), "page-links")
    numbered = edges.select(
        "src_address", "dst_address", label_id(F.col("src_address")).alias("src"), label_id(F.col("dst_address")).alias("dst")
    )
    addresses = numbered.select(F.col("src_address").alias("address"), F.col("src").alias("id")).union(
        numbered.select(F.col("dst_address").alias("address"), F.col("dst").alias("id"))
    ).dropDuplicates(["address"])
    assert_no_collisions(addresses.withColumnRenamed("address", "label"))
    graph = LinkGraph.build(numbered.select("src", "dst"))
    ranks = iterate_ranks(graph, POWER, steps=STEPS).ranks
    return addresses.join(ranks, "id").select("address", "value")


# --- reference SQL (DuckDB) ------------------------------------------------------------------

PAGE_HREF_RANKS_SQL = (
    "SELECT id AS address, value FROM (" + ranks_sql("power", edges=HREF_EDGES) + ")"
)
