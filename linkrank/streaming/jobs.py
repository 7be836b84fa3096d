"""Streaming jobs: continuous ingest of edge-list text and running counts over arriving links.

Sources are folders of arriving parquet files read with Structured Streaming's file source; the
offsets and the aggregation or de-duplication state live in the query's checkpoint folder, so a
stopped job resumes where it left off. Results go to exactly-once tables (see ``update_log``).
No watermark is set by default: a late row of any age still updates its day, at the cost of
keeping state for every key. Pass ``lateness`` to bound that state when late rows are known
never to be older.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from linkrank import storage
from linkrank.plans.sql_text import EDGE_LINE_KINDS
from linkrank.sources import edge_lines
from linkrank.streaming.update_log import read_appended, read_latest, write_batch

EDGE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("src", LongType()),
        StructField("dst", LongType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)


def arriving(spark: SparkSession, folder: str, name: str, *, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the parquet files of table ``name`` arriving in ``folder``.

    ``<name>.parquet``, itself one file or a folder of them, and files named ``<name>-*.parquet`` are picked up in
    arrival order.
    """
    paths = f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}"
    reader = spark.readStream.schema(spark.read.parquet(paths).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(paths)


def run_batches(stream: DataFrame, handler, checkpoint: str, mode: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_edge_text(spark: SparkSession, source: DataFrame, out: str) -> None:
    """Append typed edges of arriving lines to ``out/edges`` and bad lines to ``out/quarantine``.

    A position (source_file, line_no) delivered again is dropped by the stream's de-duplication
    state, so it yields no second row even across restarts.
    """
    lines = source.select("source_file", "line_no", "line").dropDuplicates(edge_lines.LINE_KEY)
    kinds = edge_lines.classify_edge_lines(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("kind") == edge_lines.EDGE).select(*EDGE_SCHEMA.fieldNames()), f"{out}/edges", batch_id)
        write_batch(
            batch.where(F.col("kind") == edge_lines.BAD).select(*QUARANTINE_SCHEMA.fieldNames()),
            f"{out}/quarantine",
            batch_id,
        )
        batch.unpersist()

    run_batches(kinds, handle, f"{out}/_checkpoint", "append")


def ingested_edges(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/edges", EDGE_SCHEMA)


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


OUT_DEGREE_SCHEMA = StructType([StructField("id", LongType()), StructField("out_degree", LongType())])


def maintain_out_degrees(spark: SparkSession, source: DataFrame, out: str) -> None:
    """Keep ``out/out_degrees`` up to date with every arriving link row that has a target."""
    counts = (
        source.where(F.col("dst").isNotNull())
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("out_degree"))
    )
    run_batches(counts, lambda batch, batch_id: write_batch(batch, f"{out}/out_degrees", batch_id), f"{out}/_checkpoint", "update")


def current_out_degrees(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/out_degrees", ["id"], ["out_degree"], OUT_DEGREE_SCHEMA)


DAY_SOURCE_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("src", LongType()),
        StructField("edge_rows", LongType()),
        StructField("null_dst_rows", LongType()),
    ]
)


def maintain_daily_link_counts(spark: SparkSession, source: DataFrame, out: str, *, lateness: str | None = None) -> None:
    """Keep per (crawl day, source) row counts in ``out/day_sources`` as link rows arrive.

    A late row updates the count of the day it was crawled on, however late it arrives. With
    ``lateness``, a day is closed and its state dropped once rows that much younger have arrived.
    """

    def utc_day(time):
        return F.to_date(F.to_utc_timestamp(time, F.current_timezone())).alias("day")

    numbers = [F.count("dst").alias("edge_rows"), F.count(F.when(F.col("dst").isNull(), 1)).alias("null_dst_rows")]
    if lateness:
        # One-day windows start at midnight UTC.
        days = source.withWatermark("crawled_at", lateness).groupBy(F.window("crawled_at", "1 day"), "src").agg(*numbers)
        counts = days.select(utc_day("window.start"), "src", "edge_rows", "null_dst_rows")
    else:
        counts = source.groupBy(utc_day("crawled_at"), "src").agg(*numbers)
    run_batches(counts, lambda batch, batch_id: write_batch(batch, f"{out}/day_sources", batch_id), f"{out}/_checkpoint", "update")


def current_daily_link_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per crawl day: edge rows, rows without target and distinct sources of edge rows."""
    per_source = read_latest(spark, f"{out}/day_sources", ["day", "src"], ["edge_rows", "null_dst_rows"], DAY_SOURCE_SCHEMA)
    return per_source.groupBy(F.col("day").cast("date").alias("day")).agg(
        F.sum("edge_rows").cast("bigint").alias("edge_rows"),
        F.sum("null_dst_rows").cast("bigint").alias("null_dst_rows"),
        F.count(F.when(F.col("edge_rows") > 0, 1)).cast("bigint").alias("sources"),
    )


def stream_edge_text_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the arriving ``edge_text`` files of ``folder``; returns the typed edge table."""
    out = out or storage.new_run_folder(spark, "edge-ingest")
    ingest_edge_text(spark, arriving(spark, folder, "edge_text"), out)
    return ingested_edges(spark, out)


def stream_out_degrees(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Maintain out-degrees over the arriving ``links`` files of ``folder``; returns the table."""
    out = out or storage.new_run_folder(spark, "stream-degrees")
    maintain_out_degrees(spark, arriving(spark, folder, "links"), out)
    return current_out_degrees(spark, out)


def stream_daily_link_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Maintain per-day link counts over the arriving ``links`` files of ``folder``."""
    out = out or storage.new_run_folder(spark, "stream-daily")
    maintain_daily_link_counts(spark, arriving(spark, folder, "links"), out)
    return current_daily_link_counts(spark, out)


# --- reference SQL (DuckDB): the stream's final tables equal these batch queries ---------------

STREAM_OUT_DEGREES_SQL = "SELECT src AS id, count(*)::BIGINT AS out_degree FROM links WHERE dst IS NOT NULL GROUP BY src"
STREAM_DAILY_LINK_COUNTS_SQL = """
SELECT CAST(crawled_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(dst)::BIGINT AS edge_rows,
       count(*) FILTER (WHERE dst IS NULL)::BIGINT AS null_dst_rows,
       count(DISTINCT src) FILTER (WHERE dst IS NOT NULL)::BIGINT AS sources
FROM links GROUP BY 1
"""
STREAM_EDGE_TEXT_INGEST_SQL = f"SELECT source_file, line_no, src, dst FROM ({EDGE_LINE_KINDS}) WHERE kind = 'edge'"
