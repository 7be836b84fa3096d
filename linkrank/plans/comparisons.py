"""Comparing rankings of the crawl graph, and writing ranks and reports as text.

The main comparison runs ten-step power iteration (dangling rank spread evenly) and ten-step
static iteration (dangling rank leaks away, rescaled at the end) on the same prepared graph, and
reports the six error metrics between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.functions.metrics import six_errors
from linkrank.operators.pagerank import POWER, STATIC, iterate_ranks, power_and_static
from linkrank.plans.crawl import STEPS, crawl_graph
from linkrank.plans.sql_text import compare_sql, gap_by_step_sql, ranks_sql
from linkrank.sources.text_io import read_pair_lines, write_pair_lines


def compare_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Six errors between ten-step power and static PageRank of the crawl graph."""
    a, b = power_and_static(crawl_graph(spark, folder), STEPS)
    return six_errors(a, b)


def static_vs_power_gap_by_step(spark: SparkSession, folder: str, max_steps: int = STEPS) -> DataFrame:
    """The six errors between power and static ranks after each step count 1..max_steps; none for an empty graph."""
    graph = crawl_graph(spark, folder)
    if graph.n == 0:
        return spark.createDataFrame([], "k int, metric string, value double")
    power = iterate_ranks(graph, POWER, steps=max_steps, keep_steps=True)
    static = iterate_ranks(graph, STATIC, steps=max_steps, keep_steps=True)
    a = b = None
    for k in range(1, max_steps + 1):
        ak = power.step_ranks(k).withColumn("k", F.lit(k))
        bk = static.step_ranks(k).withColumn("k", F.lit(k))
        a = ak if a is None else a.unionByName(ak)
        b = bk if b is None else b.unionByName(bk)
    return six_errors(a, b, ["k"]).select(F.col("k").cast("int"), "metric", "value")


def write_report_to(report: DataFrame, path: str) -> DataFrame:
    """Write (metric, value) rows as ``(label,value)`` lines in one file; fail if ``path`` exists."""
    spark = report.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(f"report folder {path} already exists")
    write_pair_lines(report, "metric", "value", path, mode="errorifexists")
    return read_pair_lines(spark, path, "metric", "value")


def write_ranks_to(ranks: DataFrame, path: str, *, single_file: bool = True) -> DataFrame:
    """Write (id, value) ranks as ``(id,value)`` lines into ``path``; returns them read back."""
    spark = ranks.sparkSession
    write_pair_lines(ranks, "id", "value", path, mode="errorifexists", single_file=single_file)
    return read_pair_lines(spark, path, "id", "value", key_type="bigint")


def write_ranks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten-step power ranks of the crawl graph written as one text file of ``(id,value)`` lines."""
    from linkrank.plans.crawl import pagerank_power

    out = out or storage.new_run_folder(spark, "ranks-text")
    return write_ranks_to(pagerank_power(spark, folder), out)


def write_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The power-against-static comparison written as a text report that never overwrites."""
    out = out or storage.new_run_folder(spark, "report")
    return write_report_to(compare_methods(spark, folder), out)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

COMPARE_METHODS_SQL = compare_sql()
WRITE_REPORT_SQL = COMPARE_METHODS_SQL
WRITE_RANKS_SQL = ranks_sql("power")
STATIC_VS_POWER_GAP_BY_STEP_SQL = gap_by_step_sql()
