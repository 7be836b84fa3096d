"""Loading the crawl tables and turning them into graphs and vectors.

Every loader selects only the columns it needs, so Catalyst prunes the parquet scan, and applies
its filters before anything else, so they reach the scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Publication dates of the rank vectors that the comparison jobs refer to by name.
NOVEMBER = dt.date(2026, 11, 2)
DECEMBER = dt.date(2026, 12, 7)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crawl_edges(links: DataFrame) -> DataFrame:
    """Edge rows of the crawl graph: every link row whose target was resolved.

    Repeated rows and self-loops stay; each row is one edge of the multigraph.
    """
    return links.where(F.col("dst").isNotNull()).select("src", "dst")


def weighted_crawl_edges(links: DataFrame) -> DataFrame:
    """Matrix entries (src, dst, weight) of resolved links with a known anchor count."""
    return links.where(F.col("dst").isNotNull() & F.col("weight").isNotNull()).select(
        "src", "dst", "weight"
    )


def registry_ids(vertex_info: DataFrame) -> DataFrame:
    """Ids of all registered vertices, as ``id``."""
    return vertex_info.select(F.col("vertex_id").alias("id"))


def snapshot_entries(rank_snapshots: DataFrame) -> DataFrame:
    """All published vectors as (as_of, id, value), NULL scores dropped, exact repeats once.

    The table promises that one (as_of, vertex_id) never carries two scores, so removing exact
    repeats leaves one entry per index.
    """
    return (
        rank_snapshots.where(F.col("score").isNotNull())
        .select("as_of", F.col("vertex_id").alias("id"), F.col("score").alias("value"))
        .dropDuplicates(["as_of", "id"])
    )


def snapshot_vector(rank_snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """The published vector of one date as a vector table (id, value)."""
    entries = rank_snapshots.where(
        (F.col("as_of") == F.lit(as_of)) & F.col("score").isNotNull()
    ).select(F.col("vertex_id").alias("id"), F.col("score").alias("value"))
    return entries.dropDuplicates(["id"])
