"""Toxicity scores by their accuracy on texts that the model never saw."""

import random

import numpy as np
import pyarrow as pa

from linkrank.llm import toxicity
from tests.llm.conftest import SCHEMA, prose

INSULTS = ["blockhead", "dunderhead", "nincompoop"]  # mild ones, made up into texts for this test
MISSPELT = ["blockheads", "BLOKHEAD", "dunderheaded", "ninncompoop"]


def with_words(seed, words, draw, share=0.1):
    return " ".join(draw.choice(words) if draw.random() < share else word for word in prose(seed, 80).split())


def test_unseen_spellings_are_found_and_clean_texts_left_alone(spark, odd_docs, odd_rows, no_docs):
    draw = random.Random(4)
    rows = [(i, with_words(i, INSULTS, draw) + " " + INSULTS[i % 3] if i % 4 == 0 else prose(i, 80)) for i in range(800)]
    fresh = [(1000 + i, with_words(5000 + i, MISSPELT, draw) + " " + MISSPELT[i % 4]) for i in range(60)]
    fresh += [(2000 + i, prose(9000 + i, 5 + i)) for i in range(100)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(1, None), (77777, 1)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.train(docs, labels)
    scores = dict(toxicity.score(spark.createDataFrame(fresh, docs.schema), model).collect())
    assert np.mean([scores[1000 + i] >= 0.7 for i in range(60)]) >= 0.9
    assert np.mean([scores[2000 + i] >= 0.7 for i in range(100)]) <= 0.02

    odd = toxicity.score(odd_docs, model).collect()
    assert len(odd) == len(odd_rows)
    assert all(0 <= row.score < 0.7 for row in odd)
    assert toxicity.score(no_docs, model).count() == 0
    assert toxicity.train(docs, labels.filter("toxic = 0")) is None
    assert toxicity.train(spark.createDataFrame([], SCHEMA), labels) is None
    assert {row.score for row in toxicity.score(odd_docs, None).collect()} == {0.0}


def test_subwords_of_a_text():
    first, second, third, empty = toxicity.subwords(pa.array(["An Ox!", "ox an\nox", "no", None]))
    assert len(first) == 6  # " an", "an ", " an " and those of "ox"
    assert set(first) == set(second)
    assert not set(first) & set(third)
    assert len(empty) == 0
