"""Results follow the input as it is now, and bad input never gives rows."""

import datetime as dt

import pytest

from linkrank.operators import pagerank
from linkrank.plans import comparisons, crawl, snapshots
from linkrank.streaming import jobs

LINKS = "src bigint, dst bigint, weight double"


def test_ranks_follow_a_replaced_table(spark, out_dir):
    for edges in ([(1, 2), (2, 1)], [(7, 8), (8, 9), (9, 7)]):
        rows = [(src, dst, 1.0) for src, dst in edges]
        spark.createDataFrame(rows, LINKS).write.mode("overwrite").parquet(f"{out_dir}/links.parquet")
        for job in (crawl.pagerank_power, crawl.power_ranks_resumable):
            ranks = {row.id: row.value for row in job(spark, out_dir).collect()}
            assert ranks == pytest.approx({src: 1.0 for src, _ in edges})


def test_a_vector_without_scores_has_norm_zero(spark, out_dir):
    first, second = dt.date(2026, 10, 5), dt.date(2026, 11, 2)
    rows = [(first, 1, 3.0), (first, 2, 4.0), (first, 2, 4.0), (second, 1, None)]
    spark.createDataFrame(rows, "as_of date, vertex_id bigint, score double").write.parquet(f"{out_dir}/rank_snapshots.parquet")
    assert {tuple(row) for row in snapshots.l2_norm(spark, out_dir).collect()} == {(first, 5.0), (second, 0.0)}
    assert {tuple(row) for row in snapshots.inf_norm(spark, out_dir).collect()} == {(first, 4.0), (second, 0.0)}
    drift = {row.metric: row.value for row in snapshots.snapshot_drift_series(spark, out_dir).collect()}
    assert drift == {
        "Infinity Error": 4.0,
        "Euclidean Error": 5.0,
        "Infinity Error Relative to Matrix": 1.0,
        "Euclidean Error Relative to Matrix": 1.0,
        "Infinity Error Relative to Graph": None,
        "Euclidean Error Relative to Graph": None,
    }


def test_days_are_closed_after_the_allowed_lateness(spark, out_dir):
    schema = "src bigint, dst bigint, crawled_at timestamp"
    batches = [("2026-12-20", 1), ("2026-12-21", 1), ("2026-12-01", 2)]
    for day, src in batches:
        rows = spark.createDataFrame([(src, 5, dt.datetime.fromisoformat(f"{day}T03:00:00+00:00"))], schema)
        rows.write.mode("append").parquet(f"{out_dir}/in")
        jobs.maintain_daily_link_counts(
            spark, spark.readStream.schema(schema).parquet(f"{out_dir}/in"), f"{out_dir}/state", lateness="1 hour"
        )
    days = {row.day.isoformat(): row.edge_rows for row in jobs.current_daily_link_counts(spark, f"{out_dir}/state").collect()}
    assert days == {"2026-12-20": 1, "2026-12-21": 1}


def test_an_empty_graph_gives_empty_tables(spark, out_dir):
    schema = "src bigint, dst bigint, weight double, crawled_at timestamp, ingested_at timestamp"
    spark.createDataFrame([], schema).write.parquet(f"{out_dir}/links.parquet")
    assert comparisons.static_vs_power_gap_by_step(spark, out_dir).count() == 0
    graph = crawl.crawl_graph(spark, out_dir)
    assert pagerank.pagerank_step(graph, spark.createDataFrame([(1, 1.0)], "id bigint, value double")).count() == 0
