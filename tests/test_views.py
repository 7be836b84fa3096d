"""Topic ranks, the bow tie, updated ranks and graphs in text files, against plain Python on small graphs."""

import random

import pytest

from linkrank.operators import topics
from linkrank.operators.bow_tie import bow_tie_parts
from linkrank.operators.iterate import StepStore
from linkrank.operators.layout import LinkGraph
from linkrank.operators.topics import topic_ranks
from linkrank.plans import files

PAIRS = "src bigint, dst bigint"
LINKS = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 5), (5, 1), (6, 4)]


def plain_ranks(edges, steps, start=None):
    """Power iteration on the sum-to-one scale; with ``start``, rank leaks and returns to the start."""
    ids = {v for edge in edges for v in edge}
    degree = {v: sum(src == v for src, _ in edges) for v in ids}
    ranks = start or {v: 1 / len(ids) for v in ids}
    for _ in range(steps):
        lost = 0.85 * sum(r for v, r in ranks.items() if not degree[v]) + 0.15
        new = {v: 0.15 * start.get(v, 0) if start else lost / len(ids) for v in ids}
        for src, dst in edges:
            new[dst] += 0.85 * ranks.get(src, 0) / degree[src]
        ranks = new
    return {v: r / sum(ranks.values()) for v, r in ranks.items()}


def test_topics_start_at_their_own_seeds(spark):
    seeds = [("a", 1), ("a", 1), ("a", 5), ("b", 6), ("none", 99), ("b", 98)]
    graph = LinkGraph.build(spark.createDataFrame(LINKS, PAIRS))
    rows = topic_ranks(graph, spark.createDataFrame(seeds, "topic string, id bigint")).collect()
    found = {(r.topic, r.id): r.value for r in rows}
    expected = {("a", v): r for v, r in plain_ranks(LINKS, 10, {1: 0.5, 5: 0.5}).items()}
    expected |= {("b", v): r for v, r in plain_ranks(LINKS, 10, {6: 1.0}).items()}
    assert found == pytest.approx(expected)
    assert len(rows) == 12 and found["b", 1] == 0


def test_topics_share_the_pass_over_the_edges(spark, monkeypatch):
    saved, save = [], StepStore.save
    monkeypatch.setattr(StepStore, "save", lambda self, df, *rest: saved.append(df.count()) or save(self, df, *rest))
    monkeypatch.setattr(topics, "AT_ONCE", 3)
    graph = LinkGraph.build(spark.createDataFrame(LINKS, PAIRS))
    seeds = [(f"topic {v}", v) for v in range(1, 5)]
    found = {(r.topic, r.id): r.value for r in topic_ranks(graph, spark.createDataFrame(seeds, "topic string, id bigint")).collect()}
    assert found == pytest.approx({(t, v): r for t, seed in seeds for v, r in plain_ranks(LINKS, 10, {seed: 1.0}).items()})
    assert set(saved) == {graph.n}


def plain_parts(edges):
    ids = sorted({v for edge in edges for v in edge})

    def reach(start, pairs):
        found, waiting = {start}, [start]
        while waiting:
            at = waiting.pop()
            ahead = {dst for src, dst in pairs if src == at} - found
            found |= ahead
            waiting += ahead
        return found

    back = [(dst, src) for src, dst in edges]
    core = max((reach(v, edges) & reach(v, back) for v in ids), key=lambda found: (len(found), -min(found)))
    one = min(core)
    parts = dict.fromkeys(ids, "disconnected")
    for part, found in (
        ("tendril", reach(one, edges + back)),
        ("out", reach(one, edges)),
        ("in", reach(one, back)),
        ("core", core),
    ):
        parts |= dict.fromkeys(found, part)
    return parts


def several_cores():
    """Small random graphs side by side, then two cycles of four of which the first has larger ids."""
    draw = random.Random(3)
    edges = [(base + draw.randrange(9), base + draw.randrange(9)) for base in (100, 200, 300) for _ in range(11)]
    return edges + [(9, 21), (21, 22), (22, 23), (23, 24), (24, 21), (24, 11), (11, 12), (12, 13), (13, 14), (14, 11)]


@pytest.mark.parametrize("edges", [LINKS, several_cores(), [(3, 2), (2, 1), (7, 7)], []], ids=["small", "several", "no-cycle", "empty"])
def test_bow_tie(spark, edges):
    found = {r.id: r.part for r in bow_tie_parts(spark.createDataFrame(edges, PAIRS)).collect()}
    assert found == (plain_parts(edges) if edges else {})


def test_edge_files(spark, tmp_path):
    (tmp_path / "more").mkdir()
    lines = [f"{src}\t{dst}\r" for src, dst in LINKS]
    (tmp_path / "a.tsv").write_text("# header\n\n" + "\n".join(lines[:4]) + "\n", newline="")
    (tmp_path / "more" / "b.tsv").write_text("\n".join(lines[4:]), newline="")
    found = {r.id: r.value for r in files.edge_file_ranks(spark, str(tmp_path)).collect()}
    assert found == pytest.approx({v: r * 6 for v, r in plain_ranks(LINKS, 10).items()})
    (tmp_path / "more" / "bad.tsv").write_text("1\t2\n3;4\n")
    with pytest.raises(Exception, match=r"bad\.tsv: 3;4"):
        files.edge_file_ranks(spark, str(tmp_path))


def test_labelled_files(spark, tmp_path):
    # Made-up labels, two of which differ in case only.
    path = tmp_path / "labels.tsv"
    path.write_text("# from\tto\n Ann \tBo\r\nBo\tBo\textra\nann\tBo\n \t \n", newline="")
    rows = files.labeled_file_graph(spark, str(path)).collect()
    assert {(r.label, r.out_degree, r.in_degree) for r in rows} == {("Ann", 1, 0), ("ann", 1, 0), ("Bo", 1, 3)}
    assert len({r.id for r in rows}) == 3
    path.write_text("a\tb\nalone\n")
    with pytest.raises(Exception, match=r"labels\.tsv: alone"):
        files.labeled_file_graph(spark, str(path))
