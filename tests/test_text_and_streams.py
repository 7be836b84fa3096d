"""Edge-list and labelled text, text sinks, resumable ranking and streaming restarts."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkrank.operators.layout import LinkGraph
from linkrank.operators.pagerank import POWER, iterate_ranks
from linkrank.plans.comparisons import write_ranks_to, write_report_to
from linkrank.sources import label_lines
from linkrank.streaming import jobs, silences
from linkrank.plans import crawl

LINES = "source_file string, line_no bigint, line string"

# Made-up dump lines covering every grammar case, including a re-delivered position.
DUMP = [
    ("a.tsv", 1, "# header"),
    ("a.tsv", 2, "0\t1"),
    ("a.tsv", 3, "0\t1\textra"),
    ("a.tsv", 4, "0   2"),
    ("a.tsv", 5, ""),
    ("a.tsv", 6, "1"),
    ("a.tsv", 7, "a\tb"),
    ("a.tsv", 8, " 3\t4\r"),
    ("a.tsv", 9, "5.0\t6"),
    ("a.tsv", 10, "99999999999999999999\t1"),
    ("a.tsv", 11, "+7\t-8"),
    ("a.tsv", 12, "5\t"),
    ("a.tsv", 2, "0\t1"),
]


def test_labels_are_exact_and_numbered_by_content(spark):
    # Made-up labelled lines: case and padding variants, an empty label and a single label.
    rows = [
        ("l.tsv", 1, "# from\tto"),
        ("l.tsv", 2, "Alpha\thttps://x.example/"),
        ("l.tsv", 3, " alpha \thttps://x.example/\r"),
        ("l.tsv", 4, "Alpha\t"),
        ("l.tsv", 5, "only-one"),
        ("l.tsv", 6, "Beta\tAlpha\tignored"),
    ]
    df = spark.createDataFrame(rows, LINES)
    edges = {r["line_no"]: r for r in label_lines.labeled_edges(df).collect()}
    assert set(edges) == {2, 3, 6}
    assert edges[3]["src_label"] == "alpha" and edges[3]["src_id"] != edges[2]["src_id"]
    assert edges[6]["dst_id"] == edges[2]["src_id"]
    bad = {r["line_no"]: r["reason"] for r in label_lines.bad_label_lines(df).collect()}
    assert bad == {4: "empty target label", 5: "one label only"}
    dictionary = label_lines.label_dictionary(label_lines.labeled_edges(df))
    label_lines.assert_no_collisions(dictionary)
    clash = spark.createDataFrame([("a", 1), ("b", 1)], "label string, id bigint")
    with pytest.raises(ValueError):
        label_lines.assert_no_collisions(clash)


def test_rank_text_round_trip_is_exact(spark, out_dir):
    values = [(1, 0.1), (2, 1.0 / 3), (3, 1.25e-7), (4, 12345678.9), (5, 2.0e-300), (6, 7.0)]
    df = spark.createDataFrame(values, "id bigint, value double")
    back = write_ranks_to(df, os.path.join(out_dir, "ranks"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(values)
    files = [f for f in os.listdir(os.path.join(out_dir, "ranks")) if f.startswith("part-")]
    assert len(files) == 1
    text = open(os.path.join(out_dir, "ranks", files[0])).read()
    assert "E" not in text and "(3,0.000000125)" in text


def test_report_never_overwrites(spark, out_dir):
    report = spark.createDataFrame([("Infinity Error", 0.5), ("Euclidean Error", None)], "metric string, value double")
    path = os.path.join(out_dir, "errors")
    back = {r["metric"]: r["value"] for r in write_report_to(report, path).collect()}
    assert back == {"Infinity Error": 0.5, "Euclidean Error": None}
    with pytest.raises(FileExistsError):
        write_report_to(report, path)


def test_resumed_run_equals_uninterrupted_run(spark):
    edges = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (1, 2), (1, 4), (3, 0), (3, 2)], "src bigint, dst bigint")
    graph = LinkGraph.build(edges)
    folder = tempfile.mkdtemp(prefix="linkrank-resume-")
    iterate_ranks(graph, POWER, steps=4, folder=folder, resume=True)
    stamp = os.path.getmtime(os.path.join(folder, "step=00004"))
    resumed = iterate_ranks(graph, POWER, steps=10, folder=folder, resume=True)
    assert os.path.getmtime(os.path.join(folder, "step=00004")) == stamp
    plain = iterate_ranks(graph, POWER, steps=10)
    a = sorted(tuple(r) for r in resumed.ranks.collect())
    b = sorted(tuple(r) for r in plain.ranks.collect())
    assert [x[0] for x in a] == [x[0] for x in b]
    assert [x[1] for x in a] == pytest.approx([x[1] for x in b], abs=1e-12)


def _arrivals(source_file, name, parts):
    """Split a table into ``parts`` files named like arriving batches, in a fresh folder."""
    table = pq.read_table(source_file)
    folder = tempfile.mkdtemp(prefix="linkrank-arrivals-")
    step = (table.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        names.append(os.path.join(folder, f"{name}-{i:03d}.parquet"))
    return table, folder, step, names


def test_out_degree_stream_survives_restart(spark, sf001):
    table, folder, step, names = _arrivals(os.path.join(sf001, "links.parquet"), "links", 3)
    out = tempfile.mkdtemp(prefix="linkrank-stream-")
    pq.write_table(table.slice(0, step), names[0])
    jobs.maintain_out_degrees(spark, jobs.arriving(spark, folder, "links"), out)
    # The job stops; more rows arrive; it resumes from its checkpoint.
    pq.write_table(table.slice(step, step), names[1])
    pq.write_table(table.slice(2 * step), names[2])
    jobs.maintain_out_degrees(spark, jobs.arriving(spark, folder, "links"), out)
    got = sorted(tuple(r) for r in jobs.current_out_degrees(spark, out).collect())
    want = sorted(tuple(r) for r in crawl.out_degrees(spark, sf001).collect())
    assert got == want
    days = jobs.stream_daily_link_counts(spark, folder)
    links = spark.read.parquet(os.path.join(sf001, "links.parquet"))
    batch = links.groupBy(F.to_date("crawled_at").alias("day")).agg(
        F.count("dst").alias("edge_rows"),
        F.count(F.when(F.col("dst").isNull(), 1)).alias("null_dst_rows"),
        F.countDistinct(F.when(F.col("dst").isNotNull(), F.col("src"))).alias("sources"),
    )
    assert sorted(tuple(r) for r in days.collect()) == sorted(tuple(r) for r in batch.collect())


def test_silences_are_revised_by_late_rows_and_survive_restarts(spark):
    """Made-up signs of two hosts arrive in three files, the job stopping after each."""
    start = dt.datetime(2026, 5, 1)
    hosts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id bigint, host string")
    folder, out = tempfile.mkdtemp(prefix="linkrank-signs-"), tempfile.mkdtemp(prefix="linkrank-silences-")
    # (page, hours after the start); the last file is late news.
    arrivals = [[(1, 0), (3, 1), (2, 100)], [(4, 190), (9, 200)], [(1, 50), (3, 72), (3, 150), (2, 100)]]
    reports = [
        {("a", 0, 100), ("b", 1, None)},
        {("a", 0, 100), ("a", 100, None), ("b", 1, None)},
        {("a", 100, None), ("b", 72, 150)},
    ]
    for number, (rows, expected) in enumerate(zip(arrivals, reports, strict=True)):
        times = [(page, start + dt.timedelta(hours=hours)) for page, hours in rows]
        table = pa.table({"src": [page for page, _ in times], "crawled_at": pa.array([t for _, t in times], pa.timestamp("us", "UTC"))})
        pq.write_table(table, os.path.join(folder, f"links-{number}.parquet"))
        silences.watch_hosts(spark, jobs.arriving(spark, folder, "links"), hosts, out)
        found = silences.silences(spark, out).collect()
        hours = [[t and (t - start).total_seconds() / 3600 for t in row[1:]] for row in found]
        assert {(row.host, *when) for row, when in zip(found, hours, strict=True)} == expected


@pytest.fixture()
def table_of_parts(spark):
    """Writes rows as ``<name>.parquet``, a folder of several part files, and returns the folder that holds it."""
    folder = tempfile.mkdtemp(prefix="linkrank-parts-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder

    return write


CRAWLED = "src bigint, dst bigint, crawled_at timestamp"


def test_daily_counts_of_a_table_in_parts(spark, table_of_parts):
    days = [dt.datetime(2026, 5, 1, 12), dt.datetime(2026, 5, 2, 12)]
    folder = table_of_parts("links", [(1, 2, days[0]), (1, 3, days[0]), (2, None, days[0]), (2, 1, days[1])], CRAWLED)
    found = {tuple(row) for row in jobs.stream_daily_link_counts(spark, folder).collect()}
    assert found == {(days[0].date(), 2, 1, 1), (days[1].date(), 1, 0, 1)}


def test_edge_ingest_of_a_table_in_parts(spark, table_of_parts):
    folder = table_of_parts("edge_text", DUMP, LINES)
    found = sorted(tuple(row) for row in jobs.stream_edge_text_ingest(spark, folder).collect())
    assert found == [("a.tsv", 2, 0, 1), ("a.tsv", 3, 0, 1), ("a.tsv", 4, 0, 2), ("a.tsv", 8, 3, 4), ("a.tsv", 11, 7, -8)]


def test_out_degrees_of_a_table_in_parts(spark, table_of_parts):
    day = dt.datetime(2026, 5, 1)
    folder = table_of_parts("links", [(1, 2, day), (1, 2, day), (2, None, day), (3, 1, day)], CRAWLED)
    assert {tuple(row) for row in jobs.stream_out_degrees(spark, folder).collect()} == {(1, 2), (3, 1)}


def test_silent_hosts_of_a_table_in_parts(spark, table_of_parts):
    first, later = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 9)
    table_of_parts("vertex_info", [(1, "a"), (2, "b")], "vertex_id bigint, host string")
    folder = table_of_parts("links", [(1, 2, first), (2, 1, first), (1, 2, later)], CRAWLED)
    assert {tuple(row) for row in silences.stream_silent_hosts(spark, folder).collect()} == {("a", first, later), ("b", first, None)}
