"""Jobs over labelled edge text in ``label_text``: numbering labels and ranking the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.layout import LinkGraph
from linkrank.operators.pagerank import STATIC, iterate_ranks
from linkrank.sources import label_lines
from linkrank.sources.tables import load

STEPS = 10


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "label_text")


def write_dictionary(edges: DataFrame, out: str) -> DataFrame:
    """Write the id-to-label dictionary of numbered edges to ``out`` and check it for collisions."""
    label_lines.label_dictionary(edges).write.mode("errorifexists").parquet(out)
    written = edges.sparkSession.read.parquet(out)
    label_lines.assert_no_collisions(written)
    return written


def encode_labeled_edges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Numbered edges with their labels; bad lines are set aside and collisions fail the job."""
    out = out or storage.new_run_folder(spark, "labelled-edges")
    text = _lines(spark, folder)
    label_lines.bad_label_lines(text).write.mode("errorifexists").parquet(f"{out}/quarantine")
    label_lines.labeled_edges(text).write.mode("errorifexists").parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    write_dictionary(edges, f"{out}/dictionary")
    return edges


def label_dictionary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every distinct label with its 64-bit id; collisions fail the job."""
    out = out or storage.new_run_folder(spark, "label-dictionary")
    return write_dictionary(label_lines.labeled_edges(_lines(spark, folder)), out).select("label", "id")


def label_text_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labelled lines that are neither edges, comments nor blank, written to a quarantine table."""
    out = out or storage.new_run_folder(spark, "label-quarantine")
    label_lines.bad_label_lines(_lines(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def labeled_graph_ranks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Static ranks of the labelled graph with each vertex's label."""
    out = out or storage.new_run_folder(spark, "labelled-ranks")
    text = _lines(spark, folder)
    label_lines.bad_label_lines(text).write.mode("errorifexists").parquet(f"{out}/quarantine")
    edges = storage.stored(label_lines.labeled_edges(text), "labelled-edges")
    dictionary = write_dictionary(edges, f"{out}/dictionary")
    graph = LinkGraph.build(edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
    ranks = iterate_ranks(graph, STATIC, steps=STEPS).ranks
    return dictionary.join(ranks, "id").select("label", "id", "value")


# --- reference SQL (DuckDB) ------------------------------------------------------------------

LABEL_TEXT_QUARANTINE_SQL = r"""
SELECT source_file, line_no, line, reason FROM (
  SELECT source_file, line_no, line,
         CASE WHEN len(fields) < 2 THEN 'one label only'
              WHEN regexp_replace(fields[1], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') = '' THEN 'empty source label'
              WHEN regexp_replace(fields[2], '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') = '' THEN 'empty target label'
         END AS reason,
         regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') = '' OR starts_with(line, '#') AS skipped
  FROM (SELECT source_file, line_no, any_value(line) AS line, string_split(any_value(line), chr(9)) AS fields
        FROM label_text GROUP BY source_file, line_no)
) WHERE NOT skipped AND reason IS NOT NULL
"""
