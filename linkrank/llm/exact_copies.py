"""Exact duplicates in three combining steps that no large group of copies can overload.

1. Each input task combines the equal texts it reads itself.
2. Groups with the same digest are merged under one of several salts, so the copies of one text
   are spread over that many tasks.
3. The winners of all salts are combined.

Every step groups by the digest and the full text, so texts are equal only if they are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import stored, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 16


def find_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are compared without ASCII white space; null counts as empty, and all empty texts are
    equal. The row with the longest original text stays, then the one with the smallest id (null
    is smallest). Rows that repeat that id with the same text are all marked kept.
    """
    text = text_or_empty(text_column)
    rows = docs.select(
        F.col(f"`{id_column}`").alias("doc_id"),
        F.translate(text, WHITE_SPACE, "").alias("content"),
        (-F.length(text)).alias("shortness"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    check = F.xxhash64("content")

    combined = (
        rows.groupBy("text_sha256", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "content")
        .agg(F.min(F.struct("shortness", "doc_id")).alias("best"), F.count("*").alias("copies"))
        .groupBy("text_sha256", "content")
        .agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
        .select("text_sha256", check.alias("check"), F.col("best.doc_id").alias("keep_id"), "group_size")
    )
    winners = stored(combined, "exact-winners")
    return (
        rows.select("doc_id", "text_sha256", check.alias("check"))
        .join(winners, ["text_sha256", "check"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
