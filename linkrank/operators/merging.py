"""Merging vertices that are one page under differently spelt addresses."""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkrank import storage
from linkrank.operators.graph import degree_table, vertices

# Scheme and host: all before the first '/', '?' or '#' that follows '://', if none comes earlier.
SITE_PART = r"(?s)^([^/?#]*://[^/?#]*)(.*)$"


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, for which there is no built-in function."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def normal_address(url: Column) -> Column:
    """The address that all spellings of ``url`` share: composed characters, and scheme and host in lower case."""
    whole = composed(url)
    site = F.translate(F.regexp_extract(whole, SITE_PART, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.regexp_like(whole, F.lit(SITE_PART)), F.concat(site, F.regexp_extract(whole, SITE_PART, 2))).otherwise(whole)


def merged_graph(edges: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """One row per page: id, address, vertices, out_degree, in_degree.

    ``registry`` holds (id, url) with unique ids, ``edges`` (src, dst). A page has the smallest id of the vertices
    with its address. Vertices without an address, or outside the registry, are pages of their own. ``out/pages_of_vertices``
    gets the page id of every vertex, and ``out/edges`` the edges between pages, one row per edge.
    """
    spark = edges.sparkSession
    addressed = registry.select("id", normal_address(F.col("url")).alias("address")).filter("address != ''")
    addressed = storage.stored(addressed, "addresses")
    firsts = storage.stored(addressed.groupBy("address").agg(F.min("id").alias("page"), F.count("*").alias("vertices")), "pages")
    known = addressed.join(firsts, "address").select("id", "page")
    everyone = registry.select("id").union(vertices(edges)).distinct()
    everyone.join(known, "id", "left").select("id", F.coalesce("page", "id").alias("page")).write.mode("errorifexists").parquet(
        f"{out}/pages_of_vertices"
    )
    pages = spark.read.parquet(f"{out}/pages_of_vertices")

    # Few vertices change their id, so only those meet the edges.
    moved = storage.stored(pages.filter("id != page"), "moved-vertices")
    for end in ("src", "dst"):
        new = moved.select(F.col("id").alias(end), "page")
        edges = edges.join(new, end, "left").withColumn(end, F.coalesce("page", end)).drop("page")
    edges.select("src", "dst").write.mode("errorifexists").parquet(f"{out}/edges")

    table = degree_table(spark.read.parquet(f"{out}/edges"), pages.filter("id = page").select("id"))
    named = firsts.withColumnRenamed("page", "id")
    return table.join(named, "id", "left").select(
        "id", "address", F.coalesce("vertices", F.lit(1)).cast("bigint").alias("vertices"), "out_degree", "in_degree"
    )
