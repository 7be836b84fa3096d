"""PageRank on small hand-made graphs against values derived from the recurrences."""

import pytest
from pyspark.sql import functions as F
from linkrank.operators.dynamic import pagerank_until_tolerance
from linkrank.operators.iterate import StepStore
from linkrank.operators.layout import LinkGraph
from linkrank.operators.pagerank import POWER, STATIC, iterate_ranks, pagerank_step, power_and_static

GRAPHS = {
    "no_dangler": [(0, 1), (0, 2), (0, 3), (1, 2), (2, 0), (3, 0), (3, 2)],
    "one_dangler": [(0, 1), (0, 2), (0, 3), (1, 2), (3, 0), (3, 2)],
    "two_danglers": [(0, 1), (0, 2), (0, 3), (1, 2), (1, 4), (3, 0), (3, 2)],
    # A repeated edge, a self-loop, an id gap and a vertex without in-edges.
    "multi": [(0, 1), (0, 1), (0, 2), (1, 1), (1, 2), (7, 0)],
}

EXPECTED = [
    ("no_dangler", POWER, 1, [1.425000000, 0.433333333, 1.708333333, 0.433333333]),
    ("no_dangler", STATIC, 1, [1.425000000, 0.433333333, 1.708333333, 0.433333333]),
    ("no_dangler", POWER, 10, [1.523489765, 0.579912275, 1.316685686, 0.579912275]),
    ("no_dangler", STATIC, 10, [1.523489765, 0.579912275, 1.316685686, 0.579912275]),
    ("no_dangler", POWER, 50, [1.518937253, 0.580365555, 1.320331637, 0.580365555]),
    ("one_dangler", POWER, 1, [0.787500000, 0.645833333, 1.920833333, 0.645833333]),
    ("one_dangler", STATIC, 1, [0.730158730, 0.550264550, 2.169312169, 0.550264550]),
    ("one_dangler", POWER, 10, [0.824742301, 0.742788585, 1.689680529, 0.742788585]),
    ("one_dangler", STATIC, 10, [0.824712153, 0.742731767, 1.689824313, 0.742731767]),
    ("one_dangler", POWER, 50, [0.824742268, 0.742750347, 1.689757039, 0.742750347]),
    ("one_dangler", STATIC, 50, [0.824742268, 0.742750347, 1.689757039, 0.742750347]),
    ("two_danglers", POWER, 1, [0.915000000, 0.773333333, 1.623333333, 0.773333333, 0.915000000]),
    ("two_danglers", STATIC, 1, [0.871212121, 0.656565657, 1.944444444, 0.656565657, 0.871212121]),
    ("two_danglers", POWER, 10, [0.914533252, 0.823625239, 1.523683018, 0.823625239, 0.914533252]),
    ("two_danglers", STATIC, 10, [0.914514832, 0.823607625, 1.523755086, 0.823607625, 0.914514832]),
    ("two_danglers", POWER, 50, [0.914536314, 0.823617499, 1.523692374, 0.823617499, 0.914536314]),
    ("multi", POWER, 10, [0.783013289, 1.507808503, 1.285929826, 0.423248382]),
    ("multi", STATIC, 10, [0.782245587, 1.508277605, 1.286641355, 0.422835453]),
]


def edges_of(spark, name):
    return spark.createDataFrame(GRAPHS[name], "src bigint, dst bigint")


def values(df):
    return [r["value"] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize("name,method,steps,expected", EXPECTED)
def test_ranks_match_recurrence(spark, name, method, steps, expected):
    graph = LinkGraph.build(edges_of(spark, name))
    got = values(iterate_ranks(graph, method, steps=steps).ranks)
    assert got == pytest.approx(expected, abs=1e-8)
    assert sum(got) == pytest.approx(graph.n)


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_split_sources_give_the_same_ranks(spark, name):
    """Splitting every source into sub-keys (as for hubs) must not change any rank."""
    plain = LinkGraph.build(edges_of(spark, name))
    split = LinkGraph.build(edges_of(spark, name), split=1)
    assert split.vertices.agg(F.max("fanout")).first()[0] > 1
    for method in (POWER, STATIC):
        a = values(iterate_ranks(plain, method, steps=7).ranks)
        b = values(iterate_ranks(split, method, steps=7).ranks)
        assert a == pytest.approx(b, abs=1e-12)


def test_two_rankings_share_their_steps(spark, monkeypatch):
    graph = LinkGraph.build(spark.createDataFrame(GRAPHS["two_danglers"], "src bigint, dst bigint"))
    expected = [dict(iterate_ranks(graph, method, steps=4).ranks.collect()) for method in (POWER, STATIC)]
    steps, save = [], StepStore.save
    monkeypatch.setattr(StepStore, "save", lambda self, df, step, *rest: steps.append(step) or save(self, df, step, *rest))
    assert [dict(ranks.collect()) for ranks in power_and_static(graph, 4)] == [pytest.approx(ranks) for ranks in expected]
    assert steps == [1, 2, 3, 4]


def test_zero_steps_give_one_everywhere(spark):
    graph = LinkGraph.build(edges_of(spark, "one_dangler"))
    assert values(iterate_ranks(graph, POWER, steps=0).ranks) == [1.0, 1.0, 1.0, 1.0]


def test_probability_scale_is_n_scale_over_n(spark):
    graph = LinkGraph.build(edges_of(spark, "two_danglers"))
    n_scale = values(iterate_ranks(graph, POWER, steps=10).ranks)
    p_scale = values(iterate_ranks(graph, POWER, steps=10, scale="probability").ranks)
    assert p_scale == pytest.approx([v / 5 for v in n_scale], abs=1e-12)


def test_one_step_on_uniform_vector(spark):
    graph = LinkGraph.build(edges_of(spark, "no_dangler"))
    uniform = spark.createDataFrame([(i, 0.25) for i in range(4)], "id bigint, value double")
    got = values(pagerank_step(graph, uniform))
    assert got == pytest.approx([v / 4 for v in [1.425, 0.433333333, 1.708333333, 0.433333333]], abs=1e-8)


@pytest.mark.parametrize(
    "tol,expected",
    [(1e-3, {"no_dangler": 16, "one_dangler": 9, "two_danglers": 7, "multi": 8}),
     (1e-6, {"no_dangler": 29, "one_dangler": 17, "two_danglers": 14, "multi": 15})],
)
def test_steps_to_convergence(spark, tol, expected):
    for name, steps in expected.items():
        run = iterate_ranks(LinkGraph.build(edges_of(spark, name)), POWER, steps=100, tolerance=tol)
        assert run.steps == steps, name


def test_convergence_fails_when_steps_run_out(spark):
    graph = LinkGraph.build(edges_of(spark, "no_dangler"))
    with pytest.raises(RuntimeError):
        iterate_ranks(graph, POWER, steps=5, tolerance=1e-6)


def test_isolated_vertices_get_teleport_only(spark):
    edges = edges_of(spark, "one_dangler")
    extra = spark.createDataFrame([(40,), (41,)], "id bigint")
    graph = LinkGraph.build(edges, extra)
    ranks = {r["id"]: r["value"] for r in iterate_ranks(graph, POWER, steps=10).ranks.collect()}
    assert len(ranks) == 6
    assert ranks[40] == pytest.approx(ranks[41])
    assert sum(ranks.values()) == pytest.approx(6)


def test_dynamic_variant_approaches_the_fixed_point(spark):
    graph = LinkGraph.build(edges_of(spark, "no_dangler"))
    run = pagerank_until_tolerance(graph, 1e-7)
    got = values(run.ranks)
    assert got == pytest.approx([1.518937253, 0.580365555, 1.320331637, 0.580365555], abs=1e-5)
    assert sum(got) == pytest.approx(4)


def test_empty_graph_gives_no_ranks(spark):
    graph = LinkGraph.build(spark.createDataFrame([], "src bigint, dst bigint"))
    assert iterate_ranks(graph, POWER, steps=3).ranks.count() == 0
