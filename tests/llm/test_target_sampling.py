"""Drawing documents that look like a target collection, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import checksums, selection, target_sampling
from linkrank.llm.shared import stored
from tests.llm.conftest import SCHEMA, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in found]


@pytest.mark.parametrize(("percent", "min_words"), [(50, 3), (100, 0), (0, 3)])
def test_draws_against_plain_python(spark, odd_rows, no_docs, percent, min_words):
    texts = ["é" * 700 + " Ünder THE sea", "a" * 300, "semi;colon 4you\x00x", "one", *[prose(i, 40) for i in range(30)]]
    rows = odd_rows + [(900 - i, text, *[None] * 6) for i, text in enumerate(texts)]
    target = [prose(3), None, "", prose(12) + " extra words"]
    docs = spark.createDataFrame(rows, SCHEMA)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")

    bags = [features(row[1], 50) for row in rows]
    corpus, liked = Counter(), Counter()
    for _, bag in bags:
        corpus.update(bag)
    for text in target:
        liked.update(features(text, 50)[1])
    top, low = corpus.total() + 50, liked.total() + 50
    gain = [math.floor(1000 * math.log((liked[k] + 1) * top / ((corpus[k] + 1) * low))) for k in range(50)]
    scored = []
    for (doc_id, *_), (words, bag) in zip(rows, bags, strict=True):
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[k] for k in bag)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((doc_id, len(bag), weight, score, words >= min_words))
    eligible = sorted((row for row in scored if row[4]), key=lambda row: (-row[3], row[0] is None, row[0]))
    drawn = [(*row[:4], place + 1) for place, row in enumerate(eligible[: len(eligible) * percent // 100])]
    others = eligible[len(drawn) :] + [row for row in scored if not row[4]]
    expected = Counter(drawn) + Counter((*row[:4], None) for row in others)

    found = target_sampling.draw_like(docs, wanted, percent=percent, min_words=min_words, buckets=50)
    assert Counter(map(tuple, found.collect())) == expected
    if percent == 50:
        assert target_sampling.draw_like(no_docs, wanted).count() == 0
        assert target_sampling.draw_like(docs, wanted.limit(0)).count() == len(rows)


def test_checksums_of_words():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts = np.array([0, 5, 9, 700, 1000])
    ends = np.array([5, 6, 600, 900, 5000])
    words = checksums.of_words(data, starts, ends)
    pieces = [data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    assert words.tolist() == [zlib.crc32(piece) for piece in pieces]
    pairs = checksums.joined(words[:-1], words[1:], (ends - starts)[1:])
    assert pairs.tolist() == [zlib.crc32(a + b" " + b) for a, b in zip(pieces, pieces[1:], strict=False)]


def test_first_rows_and_their_places_with_ties(spark):
    draw = random.Random(2)
    rows = [(draw.choice([-(2**62), 0, 7, 2**62]), draw.randrange(4), i) for i in range(200)]
    table = stored(spark.createDataFrame(rows, "a bigint, b bigint, c bigint"), "rows")
    order = [-F.col("a"), F.col("b"), F.col("c")]
    ranked = sorted(rows, key=lambda row: (-row[0], *row[1:]))
    for wanted in (0, 1, 63, 200):
        first = table.filter(selection.among_first(table, order, wanted))
        assert [tuple(row) for row in selection.numbered(first, order, "place").orderBy("place").collect()] == [
            (*row, place + 1) for place, row in enumerate(ranked[:wanted])
        ]
