"""Sparse vector algebra on small vectors with known results."""

import math

import pytest

from linkrank.functions import vectors
from linkrank.operators.graph import transition_matrix

SCHEMA = "id bigint, value double"


def vec(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def as_dict(df):
    return {r["id"]: r["value"] for r in df.collect()}


@pytest.fixture()
def x(spark):
    return vec(spark, [(0, 5.0), (1, 3.0), (2, 2.0)])


@pytest.fixture()
def y(spark):
    return vec(spark, [(0, 4.0), (1, 1.0), (2, 4.0)])


@pytest.fixture()
def z(spark):
    # A negative entry and indices that x lacks.
    return vec(spark, [(1, -7.0), (9, 1.0)])


@pytest.fixture()
def fat_matrix(spark):
    rows = [(0, 0, 2.0), (0, 1, 3.0), (1, 0, 1.0), (1, 1, 2.0), (2, 0, 0.0), (2, 1, 0.0)]
    return spark.createDataFrame(rows, "src bigint, dst bigint, weight double")


def scalar(df):
    return df.first()["value"]


def test_multiply_unit(spark):
    m = spark.createDataFrame([(0, 0, 4.0)], "src bigint, dst bigint, weight double")
    assert as_dict(vectors.multiply(vec(spark, [(0, 5.0)]), m)) == {0: 20.0}


def test_multiply_fat_matrix(x, fat_matrix):
    assert as_dict(vectors.multiply(x, fat_matrix)) == {0: 13.0, 1: 21.0}


def test_multiply_repeated_entries_add_up(spark, x):
    m = spark.createDataFrame([(0, 3, 1.0), (0, 3, 1.0), (5, 4, 2.0)], "src bigint, dst bigint, weight double")
    assert as_dict(vectors.multiply(x, m)) == {3: 10.0}


def test_add_over_union(x, z):
    assert as_dict(vectors.add(x, z)) == {0: 5.0, 1: -4.0, 2: 2.0, 9: 1.0}


def test_add_keeps_zero_sums(spark, x):
    assert as_dict(vectors.add(x, vec(spark, [(0, -5.0)])))[0] == 0.0


def test_norms(x, z):
    assert scalar(vectors.l2_norm(x)) == pytest.approx(math.sqrt(38))
    assert scalar(vectors.inf_norm(z)) == 7.0
    assert scalar(vectors.inf_norm(z, signed=True)) == 1.0


def test_distances(x, y, z):
    assert scalar(vectors.l2_distance(x, y)) == pytest.approx(3.0)
    assert scalar(vectors.inf_distance(x, y)) == pytest.approx(2.0)
    assert scalar(vectors.l2_distance(x, z)) == pytest.approx(math.sqrt(130))
    assert scalar(vectors.inf_distance(x, z)) == pytest.approx(10.0)
    assert scalar(vectors.l2_distance(z, x)) == pytest.approx(math.sqrt(130))


def test_empty_vectors_give_zero(spark):
    empty = vec(spark, [])
    assert scalar(vectors.l2_norm(empty)) == 0.0
    assert scalar(vectors.inf_norm(empty)) == 0.0
    assert scalar(vectors.l2_distance(empty, empty)) == 0.0
    assert scalar(vectors.inf_distance(empty, empty)) == 0.0


def test_normalize(x):
    assert as_dict(vectors.normalize(x)) == pytest.approx({0: 0.5, 1: 0.3, 2: 0.2})


def test_normalize_zero_sum_gives_null(spark):
    assert as_dict(vectors.normalize(vec(spark, [(0, 1.0), (1, -1.0)]))) == {0: None, 1: None}


def test_scale_keeps_zero_entries(spark):
    assert as_dict(vectors.scale(vec(spark, [(0, 0.0), (1, 2.0)]), 0.85)) == {0: 0.0, 1: 1.7}


def test_transition_matrix_ignores_weights(fat_matrix):
    rows = transition_matrix(fat_matrix.select("src", "dst")).collect()
    assert len(rows) == 6
    assert {r["weight"] for r in rows} == {0.5}
