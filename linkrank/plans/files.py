"""Jobs over plain text files of edges, given by path: one file or a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.operators.layout import LinkGraph
from linkrank.operators.pagerank import POWER, iterate_ranks
from linkrank.sources import edge_lines, label_lines
from linkrank.sources.text_io import read_lines


def edge_file_ranks(spark: SparkSession, path: str, steps: int = 10) -> DataFrame:
    """Power-iteration ranks of the graph in the edge-list files at ``path``; sums to N.

    A malformed line fails the job, naming the file and the line.
    """
    edges = edge_lines.checked_edges(read_lines(spark, path))
    return iterate_ranks(LinkGraph.build(edges), POWER, steps=steps).ranks


def labeled_file_graph(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The graph in the labelled edge files at ``path``: (label, id, out_degree, in_degree) per vertex.

    ``out/edges`` holds the numbered edges with their labels and ``out/vertices`` the returned table. A bad
    line fails the job, naming the file and the line, as do two labels with the same id.
    """
    out = out or storage.new_run_folder(spark, "labelled-graph")
    label_lines.checked_labeled_edges(read_lines(spark, path)).write.mode("errorifexists").parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    ends = F.inline(
        F.array(
            F.struct(F.col("src_label").alias("label"), F.col("src_id").alias("id"), F.lit(1).alias("leaving")),
            F.struct(F.col("dst_label").alias("label"), F.col("dst_id").alias("id"), F.lit(0).alias("leaving")),
        )
    )
    degrees = edges.select(ends).groupBy("label", "id").agg(
        F.sum("leaving").alias("out_degree"), F.sum(1 - F.col("leaving")).alias("in_degree")
    )
    degrees.write.mode("errorifexists").parquet(f"{out}/vertices")
    vertices = spark.read.parquet(f"{out}/vertices")
    label_lines.assert_no_collisions(vertices)
    return vertices
