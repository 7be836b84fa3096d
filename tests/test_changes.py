"""Link history and merged addresses on hand-written rows."""

import datetime as dt
import os

from linkrank.operators import history, merging


def day(number: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, number, hour)


def test_links_come_go_and_stay(spark):
    schema = "src bigint, dst bigint, crawled_at timestamp"
    first = [(1, 2, day(3)), (1, 2, day(2)), (1, 3, day(2)), (2, 3, day(4)), (5, 5, day(1)), (6, None, day(1))]
    second = [(1, 2, day(9)), (1, 4, day(8, 5)), (5, None, day(7)), (1, None, day(8))]
    links = history.link_history(spark.createDataFrame(first, schema), spark.createDataFrame(second, schema))
    expected = {
        (1, 2, day(2), None),  # found again
        (1, 3, day(2), day(8)),  # gone when page 1 was fetched again
        (1, 4, day(8, 5), None),  # new
        (2, 3, day(4), None),  # page 2 was not fetched again
        (5, 5, day(1), day(7)),  # page 5 has no links any more
    }
    assert set(map(tuple, links.collect())) == expected

    def alive(time):
        return {row[:2] for row in expected if row[2] <= time and (row[3] is None or row[3] > time)}

    times = [day(1), day(2), day(2, 1), day(7), day(8), day(8, 5), day(30)]
    for time in times[3:5]:
        assert set(map(tuple, history.links_at(links, time).collect())) == alive(time)
    found = history.links_at_times(links, spark.createDataFrame([(time,) for time in times], "time timestamp")).collect()
    assert sorted(map(tuple, found)) == sorted((time, *link) for time in times for link in alive(time))


def test_spellings_of_an_address_merge(spark, out_dir):
    urls = {
        10: "HTTP://Site.Example/Page",
        4: "http://site.example/Page",
        5: "http://site.example/page",
        6: "http://É.example?Q=A",
        7: "http://É.EXAMPLE?Q=A",
        8: None,
        9: "",
        11: "/Local/http://X",
        12: "/Local/http://x",
        13: "",
    }
    registry = spark.createDataFrame(list(urls.items()), "id bigint, url string")
    edges = spark.createDataFrame([(10, 4), (10, 5), (4, 10), (7, 99), (7, 99), (8, 6)], "src bigint, dst bigint")
    out = os.path.join(out_dir, "merged")
    found = {row.id: tuple(row)[1:] for row in merging.merged_graph(edges, registry, out).collect()}
    assert found == {
        4: ("http://site.example/Page", 2, 3, 2),
        5: ("http://site.example/page", 1, 0, 1),
        6: ("http://É.example?Q=A", 2, 2, 1),
        8: (None, 1, 1, 0),
        9: (None, 1, 0, 0),
        11: ("/Local/http://X", 1, 0, 0),
        12: ("/Local/http://x", 1, 0, 0),
        13: (None, 1, 0, 0),
        99: (None, 1, 0, 2),
    }
    pages = dict(spark.read.parquet(f"{out}/pages_of_vertices").collect())
    assert pages == {**{i: i for i in [*urls, 99]}, 10: 4, 7: 6}
    assert sorted(map(tuple, spark.read.parquet(f"{out}/edges").collect())) == [(4, 4), (4, 4), (4, 5), (6, 99), (6, 99), (8, 6)]
