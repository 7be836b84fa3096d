"""Drawing the documents that look most like a target collection, by importance resampling.

Texts are bags of word runs hashed into buckets. A bucket's gain is the logarithm of how much likelier
it is in the target than in the corpus, and a document weighs the sum of its gains. Adding Gumbel noise to the
weights and taking the highest sums draws without replacement in proportion to the weights' exponentials.

Gains form one array, whatever the size of the corpus, so a document is scored by looking up its runs. The
lowest score that is drawn is found by counting jobs, never by sorting the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.checksums import joined, of_words
from linkrank.llm.selection import among_first, numbered
from linkrank.llm.shared import stored, text_or_empty
from linkrank.llm.words import chunks, runs

LONGEST_RUN = 3
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
SCALE = 1000  # gains and noise are whole thousandths

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.ones(256, bool)  # of lower-case text: a-z, 0-9 and all characters beyond ASCII
_IN_WORD[:0x80] = [chr(code).isdigit() or chr(code).islower() for code in range(0x80)]
_BLOCK = 1 << 20  # bytes of text handled at once
_LAST_ID = (1 << 63) - 1


def run_buckets(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as (words per text, buckets).

    ``buckets`` has a row per run length and a column per word that runs begin at; -1 where the text ends first.
    """
    for texts in chunks(column, _BLOCK):
        data = _LOWER[texts.data]
        starts, ends = runs(_IN_WORD[data], texts.edges)
        edges = texts.per_row(starts)
        words, length = of_words(data, starts, ends), ends - starts
        left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(words))  # words from here to the text's end
        found = np.full((LONGEST_RUN, len(words)), -1, np.int64)
        run = words
        for more in range(LONGEST_RUN):
            if more:
                run = joined(run[:-1], words[more:], length[more:]) if len(run) else run
            found[more, : len(run)] = run % buckets
            found[more, left <= more] = -1
        yield np.diff(edges), found


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts: one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in run_buckets(batch.column(0), buckets):
                total += np.bincount(found.ravel() + 1, minlength=buckets + 1)[1:]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "count"])

    texts = docs.select(text_or_empty(text_column).alias("text"))
    rows = texts.mapInArrow(count, "bucket bigint, count bigint").groupBy("bucket").agg(F.sum("count")).collect()
    totals = np.zeros(buckets, np.int64)
    for bucket, total in rows:
        totals[bucket] = total
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the scaled logarithm of its share in the target over its share in the corpus."""
    buckets = len(corpus)
    corpus_size, target_size = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: id, n_features, weight, score, rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn: those with the
    highest scores, of equal ones those with the smaller id. ``rank`` numbers them from 1 and is null for
    all others. Null texts count as empty and weigh nothing. Rows without an id share one draw and come last
    among equal scores; repeated rows are drawn one by one. Other columns are not read. An empty target gives every
    bucket a gain that only depends on the corpus.
    """
    array = gains(bucket_counts(docs, text_column, buckets), bucket_counts(target, target_text_column, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(np.append(array, 0))  # -1 finds the 0

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for sizes, found in run_buckets(batch.column("text"), buckets):
                total = np.concatenate([[0], np.cumsum(shared.value[found].sum(axis=0))])
                words.append(sizes)
                weights.append(np.diff(total[np.concatenate([[0], np.cumsum(sizes)])]))
            size = np.concatenate(words)
            features = sum(np.maximum(size - less, 0) for less in range(LONGEST_RUN))
            arrays = [batch.column("id"), *map(pa.array, (size, features, np.concatenate(weights)))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), text_or_empty(text_column).alias("text"))
    weighed = texts.mapInArrow(weigh, "id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(
        weighed.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(draw)))).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "target-scores",
    )
    long_enough = F.col("n_words") >= min_words
    order = [-F.col("score"), F.coalesce("id", F.lit(_LAST_ID)), F.col("row")]
    eligible = scored.filter(long_enough)
    drawn = long_enough & among_first(eligible, order, eligible.count() * percent // 100)
    columns = ["id", "n_features", "weight", "score"]
    return (
        numbered(scored.filter(drawn), order, "rank")
        .select(*columns, "rank")
        .union(scored.filter(~drawn).select(*columns, F.lit(None).cast("bigint")))
    )
