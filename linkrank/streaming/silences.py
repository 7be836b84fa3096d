"""Watching a stream of crawled links for hosts that fall silent.

What is kept per host is its spans: stretches of signs without a gap of more than ``limit`` hours. A silence is what lies
between two spans, or between the last one and the latest sign of the whole crawl. New signs, late ones included,
only make spans longer, join them or add one. So the state has one row per span, not per sign, and any
order of arrival leads to the same spans.

Every micro-batch reads the spans of the batch before it and writes its own to ``<table>/batch_id=<n>``. A batch
that is repeated after a stop reads the same spans and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.streaming.jobs import arriving, run_batches
from linkrank.streaming.update_log import write_batch

LIMIT_HOURS = 72
SPANS = "host string, first timestamp, last timestamp, clock boolean"


def _joined(spans: DataFrame, limit_hours: int) -> DataFrame:
    """``spans`` with those merged that lie at most ``limit_hours`` apart."""
    order = Window.partitionBy("host", "clock").orderBy("first")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + F.expr(f"INTERVAL {limit_hours} HOURS"), F.lit(True)).cast("int")
    return (
        spans.withColumn("opens", opens)
        .withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("host", "clock", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("host", "first", "last", "clock")
    )


def _spans_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """The spans that the latest batch before ``batch_id`` left."""
    done = [int(name.split("=")[1]) for name in storage.list_children(spark, table) if name.startswith("batch_id=")]
    done = [number for number in done if number < batch_id]
    if not done:
        return spark.createDataFrame([], SPANS)
    return spark.read.schema(SPANS).parquet(f"{table}/batch_id={max(done)}")


def watch_hosts(spark: SparkSession, links: DataFrame, hosts: DataFrame, out: str, limit_hours: int = LIMIT_HOURS) -> None:
    """Keep the spans of every host in ``out/spans`` as rows of ``links`` (src, crawled_at) arrive.

    ``hosts`` holds (id, host); rows from other pages only move the clock of the crawl.
    """
    table = f"{out}/spans"
    hosts = hosts.filter("host IS NOT NULL")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Signs within an hour leave no gap that counts, so a host has one row per hour, however busy it is.
        hourly = batch.groupBy("src", F.date_trunc("hour", "crawled_at").alias("hour")).agg(
            F.min("crawled_at").alias("first"), F.max("crawled_at").alias("last")
        )
        signs = (
            hourly.join(hosts, F.col("src") == F.col("id"))
            .groupBy("host", "hour")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("host", "first", "last", F.lit(False).alias("clock"))
        )
        latest = batch.agg(F.max("crawled_at").alias("last")).filter("last IS NOT NULL")
        clock = latest.select(F.lit(None).cast("string").alias("host"), F.col("last").alias("first"), "last", F.lit(True).alias("clock"))
        before = _spans_before(spark, table, batch_id)
        clocks = clock.union(before.filter("clock")).groupBy("host", "clock").agg(F.max("first").alias("first"), F.max("last").alias("last"))
        spans = _joined(signs.union(before.filter("NOT clock")), limit_hours)
        write_batch(spans.union(clocks.select("host", "first", "last", "clock")), table, batch_id)

    run_batches(links.select("src", "crawled_at"), handle, f"{out}/_checkpoint", "append")


def silences(spark: SparkSession, out: str, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """All silences known so far: host, silent_from, silent_to; null while the host is still silent."""
    spans = _spans_before(spark, f"{out}/spans", 1 << 62)
    latest = spans.filter("clock").select(F.col("last").alias("latest"))  # one row
    next_sign = F.lead("first").over(Window.partitionBy("host").orderBy("first"))
    gaps = spans.filter("NOT clock").select("host", F.col("last").alias("silent_from"), next_sign.alias("silent_to"))
    is_silent = F.col("silent_to").isNotNull() | (F.col("latest") > F.col("silent_from") + F.expr(f"INTERVAL {limit_hours} HOURS"))
    return gaps.crossJoin(F.broadcast(latest)).filter(is_silent).drop("latest")


def stream_silent_hosts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Watch the arriving ``links`` files of ``folder`` for hosts without a link for more than three days."""
    out = out or storage.new_run_folder(spark, "silent-hosts")
    registry = spark.read.parquet(f"{folder}/vertex_info.parquet").select(F.col("vertex_id").alias("id"), "host")
    watch_hosts(spark, arriving(spark, folder, "links"), registry, out)
    return silences(spark, out)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

STREAM_SILENT_HOSTS_SQL = """
WITH signs AS (SELECT host, crawled_at AS t FROM links JOIN vertex_info ON src = vertex_id WHERE host IS NOT NULL),
gaps AS (SELECT host, t AS silent_from, lead(t) OVER (PARTITION BY host ORDER BY t) AS silent_to FROM signs)
SELECT * FROM gaps WHERE coalesce(silent_to, (SELECT max(crawled_at) FROM links)) > silent_from + INTERVAL 72 HOURS
"""
