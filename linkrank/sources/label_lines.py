"""Labelled edge text: lines ``<label>TAB<label>`` naming the ends of an edge by string.

Each distinct label gets a 64-bit id computed from the label alone (``xxhash64``), so equal labels
get equal ids in every job without a shared dictionary, and numbering needs no shuffle. Unlike a
32-bit hash, collisions are rare, and every job that numbers labels checks for them and fails
if two distinct labels share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.hashing import label_id
from linkrank.functions.parsing import strip_space
from linkrank.sources.edge_lines import fail_at

LINE_KEY = ["source_file", "line_no"]


def classify_label_lines(label_text: DataFrame) -> DataFrame:
    """Add ``kind`` (edge, skipped, bad), the two stripped labels and ``reason``.

    Blank lines and lines starting with ``#`` are skipped; a line with fewer than two
    TAB-separated fields or an empty label is bad. Labels are kept exactly otherwise: case and
    Unicode form are not normalised.
    """
    # Rows that share a position are exact copies: a hash aggregate over all columns drops them.
    return _classified(label_text.select(*LINE_KEY, "line").distinct())


def _classified(lines: DataFrame) -> DataFrame:
    staged = (
        lines.withColumn("_fields", F.split(F.col("line"), "\t"))
        .withColumn("_src", strip_space(F.get(F.col("_fields"), 0)))
        .withColumn("_dst", strip_space(F.get(F.col("_fields"), 1)))
    )
    skipped = (strip_space(F.col("line")) == "") | F.col("line").startswith("#")
    reason = (
        F.when(F.size("_fields") < 2, F.lit("one label only"))
        .when(F.col("_src") == "", F.lit("empty source label"))
        .when(F.col("_dst") == "", F.lit("empty target label"))
    )
    kind = F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("bad")).otherwise(F.lit("edge"))
    with_kind = staged.withColumn("kind", kind).withColumn("_reason", reason)
    return with_kind.select(
        *lines.columns,
        "kind",
        F.when(F.col("kind") == "edge", F.col("_src")).alias("src_label"),
        F.when(F.col("kind") == "edge", F.col("_dst")).alias("dst_label"),
        F.when(F.col("kind") == "bad", F.col("_reason")).alias("reason"),
    )


def _numbered() -> list[Column | str]:
    ids = [label_id(F.col(f"{end}_label")).alias(f"{end}_id") for end in ("src", "dst")]
    return ["src_label", "dst_label", *ids]


def labeled_edges(label_text: DataFrame) -> DataFrame:
    """Numbered edges of the good lines with their labels."""
    kinds = classify_label_lines(label_text).where(F.col("kind") == "edge")
    return kinds.select(*LINE_KEY, *_numbered())


def checked_labeled_edges(lines: DataFrame) -> DataFrame:
    """Numbered edges of ``lines`` (source_file, line), each read once; a bad line fails the job."""
    kinds = _classified(lines).where(F.col("kind") != "skipped")
    ok = F.col("kind") == "edge"
    return kinds.where(F.when(ok, F.lit(True)).otherwise(fail_at("bad labelled edge", lines))).select(*_numbered())


def bad_label_lines(label_text: DataFrame) -> DataFrame:
    """Lines that are neither edges, comments nor blank, with the reason."""
    kinds = classify_label_lines(label_text).where(F.col("kind") == "bad")
    return kinds.select(*LINE_KEY, "line", "reason")


def label_dictionary(edges: DataFrame) -> DataFrame:
    """Distinct labels of numbered edges as (label, id)."""
    ends = edges.select(F.col("src_label").alias("label"), F.col("src_id").alias("id")).union(
        edges.select(F.col("dst_label").alias("label"), F.col("dst_id").alias("id"))
    )
    return ends.dropDuplicates(["label"])


def assert_no_collisions(dictionary: DataFrame) -> None:
    """Fail if two distinct labels of ``dictionary`` (label, id) got the same id."""
    clash = dictionary.groupBy("id").agg(F.count("*").alias("labels")).where("labels > 1").limit(1).collect()
    if clash:
        raise ValueError(f"label id collision: id {clash[0]['id']} is shared by distinct labels")
