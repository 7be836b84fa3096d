"""Links found in raw page markup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A double-quoted href attribute; the address is the text between the quotes.
HREF = r'href="([^"]*)"'


def href_edges(pages: DataFrame) -> DataFrame:
    """One edge (src_address, dst_address) per href match in a page's markup.

    Every match counts, repeats included; empty matches are skipped. Addresses are kept exactly
    as written: no case folding, trimming or resolving of relative addresses.
    """
    found = pages.where(F.col("url").isNotNull() & F.col("html").isNotNull()).select(
        F.col("url").alias("src_address"), F.explode(F.regexp_extract_all("html", F.lit(HREF), 1)).alias("dst_address")
    )
    return found.where(F.col("dst_address") != "")
