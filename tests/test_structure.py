"""Reach, density, endorsement and distances against plain Python on small random graphs."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from linkrank.operators import bow_tie, distances, endorsement
from linkrank.operators.layout import LinkGraph


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    edges = [(min(draw.randrange(60), draw.randrange(60)), draw.randrange(60)) for _ in range(150)]
    edges += [(0, i) for i in range(40)] + [(i, 1) for i in range(30, 60)]  # a source and a target with many links
    edges += [(100 + i, 101 + i) for i in range(12)] + [(200, 200)]  # a long chain, and a page that only links to itself
    return edges + edges[:20]


@pytest.fixture(scope="module")
def edges(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


@pytest.fixture(scope="module")
def no_edges(spark):
    return spark.createDataFrame([], "src bigint, dst bigint")


def neighbours(rows):
    near = {end: set() for pair in rows for end in pair}
    for src, dst in rows:
        if src != dst:
            near[src].add(dst)
            near[dst].add(src)
    return near


def test_hub_authority_scores_equal_dense_matrices(edges, rows, no_edges):
    ids = sorted(neighbours(rows))
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst in rows:
        matrix[ids.index(src), ids.index(dst)] += 1
    hub = np.ones(len(ids))
    for _ in range(6):
        authority = matrix.T @ hub
        hub = matrix @ authority
    found = {row.id: (row.hub, row.authority) for row in endorsement.hub_authority_scores(edges, 6).collect()}
    expected = zip(hub / np.linalg.norm(hub), authority / np.linalg.norm(authority), strict=True)
    assert [found[i] for i in ids] == [pytest.approx(pair, abs=1e-12) for pair in expected]
    assert endorsement.hub_authority_scores(no_edges).count() == 0


def test_seed_distances_equal_dijkstra(spark, rows, no_edges):
    draw = random.Random(9)
    weighted = [(src, dst, 1 / draw.randrange(1, 9)) for src, dst in rows]
    seeds = [("a", 5), ("a", 7), ("a", 7), ("b", 100), ("b", 999), ("c", 0)]
    out = defaultdict(list)
    for src, dst, length in weighted:
        out[src].append((dst, length))
    expected = {}
    for topic in "abc":
        queue = [(0.0, vertex) for name, vertex in set(seeds) if name == topic]
        while queue:
            distance, vertex = heapq.heappop(queue)
            if (topic, vertex) not in expected:
                expected[topic, vertex] = distance
                for dst, length in out[vertex]:
                    heapq.heappush(queue, (distance + length, dst))
    schema = "src bigint, dst bigint, length double"
    start = spark.createDataFrame(seeds, "topic string, id bigint")
    found = distances.seed_distances(spark.createDataFrame(weighted, schema), start).collect()
    assert {(row.topic, row.id): row.distance for row in found} == pytest.approx(expected)
    assert len(found) == len(expected)
    assert distances.seed_distances(spark.createDataFrame([], schema), start).count() == 5


@pytest.fixture(scope="module")
def graph(edges):
    return LinkGraph.build(edges)


@pytest.fixture()
def no_broadcasts(spark):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast now fails
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_searches_broadcast_no_table(spark, edges, no_broadcasts):
    assert bow_tie.bow_tie_parts(edges).count() == 74
    seeds = spark.createDataFrame([("a", 100)], "topic string, id bigint")
    lengths = edges.selectExpr("src", "dst", "1D AS length")
    assert distances.seed_distances(lengths, seeds).count() == 13


def test_scores_broadcast_no_table(graph, no_broadcasts):
    ones = graph.vertices.selectExpr("id", "1D AS value")
    assert endorsement._passed_on(graph, ones, 1.0).agg({"value": "sum"}).first()[0] == graph.edges
