"""Scoring texts for toxicity by the parts of their words.

A text is the bag of its distinct subwords: runs of 3 to 5 characters that may begin or end at a word's edge. Each
subword has a vector, a text is the average of its vectors, and a linear softmax tells toxic texts from others.
Vectors and softmax are trained together. A misspelt or compound insult shares most of its subwords with
the plain one, so it is found although no label ever showed it.

The average also counts some blank subwords with a zero vector, so that a text of few words needs clear signs. As the
softmax is linear, a trained model is one number per subword bucket, and scoring is a lookup and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import text_or_empty
from linkrank.llm.words import chunks, codes, mix

SIZES = (3, 4, 5)
BUCKETS = 1 << 17
BLANKS = 300
DIMENSIONS = 8
STRETCH = 20.0  # averages are short vectors; this brings them to the size that softmax weights learn fast at
STEPS = 160
BATCH = 128
RATE = 0.05
ROWS_PER_CLASS = 5000  # labelled rows learnt from
LONGEST = 20_000  # characters of a text learnt from; scoring has no limit
CALIBRATION = 4  # every fourth labelled row sets the scale of the scores instead of the vectors
SEED = 1

_SYMBOLS = np.full(256, 32, np.int64)  # everything but letters, digits and characters beyond ASCII is an edge
for _code in [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]:
    _SYMBOLS[_code] = _code
_SYMBOLS[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_EDGE = _SYMBOLS == 32
_CODES = codes(256)[_SYMBOLS]


class Model(NamedTuple):
    """The weight of each subword bucket, and what every text starts from."""

    weights: np.ndarray
    bias: float


def subwords(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the buckets of its distinct subwords."""
    last = np.zeros(BUCKETS, np.int64)
    for texts in chunks(column, 1 << 20):
        for low, high in zip(texts.edges[:-1], texts.edges[1:], strict=True):
            text = np.concatenate([[32], texts.data[low:high], [32]]).astype(np.uint8)
            code, edges = _CODES[text], np.concatenate([[0], np.cumsum(_EDGE[text])])
            found = []
            for size in SIZES:
                count = max(0, len(text) - size + 1)
                run = np.zeros(count, np.uint64)
                for k, factor in enumerate(codes(size) | np.uint64(1)):
                    run += code[k : k + count] * factor
                whole = edges[size - 1 : size - 1 + count] == edges[1 : 1 + count]  # no edge but at the ends
                found.append(mix(run[whole]) >> np.uint64(64 - BUCKETS.bit_length() + 1))
            buckets = np.concatenate(found).astype(np.int64)
            place = np.arange(len(buckets))
            last[buckets] = place
            yield buckets[last[buckets] == place]


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(bags: list[np.ndarray], toxic: np.ndarray, seed: int = SEED) -> Model:
    """Train vectors and softmax on bags of subwords and their labels, by Adam on shuffled batches."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    state = [(part, np.zeros_like(part), np.zeros_like(part)) for part in (vectors, softmax, bias)]
    step = 0
    batches = -(-len(bags) // BATCH)
    for _ in range(-(-STEPS // batches)):
        for batch in np.array_split(random.permutation(len(bags)), batches):
            sizes = np.array([len(bags[i]) for i in batch])
            row = np.repeat(np.arange(len(batch)), sizes)
            found = np.concatenate([bags[i] for i in batch])
            share = (STRETCH / (sizes + BLANKS))[row].astype(np.float32)

            def summed(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
                columns = [np.bincount(groups, column, count) for column in values.T]
                return np.stack(columns, axis=1).astype(np.float32)

            average = summed(vectors[found] * share[:, None], row, len(batch))
            error = _softmax(average @ softmax + bias) - np.eye(2)[toxic[batch]]
            error = (error / len(batch)).astype(np.float32)
            back = summed((error @ softmax.T)[row] * share[:, None], found, BUCKETS)
            step += 1
            for (part, mean, square), slope in zip(state, (back, average.T @ error, error.sum(axis=0)), strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                part -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model((vectors @ (softmax[:, 1] - softmax[:, 0])) * STRETCH, float(bias[1] - bias[0]))


def margin(model: Model, bag: np.ndarray) -> float:
    return float(model.weights[bag].sum() / (len(bag) + BLANKS)) + model.bias


def calibrated(model: Model, margins: np.ndarray, toxic: np.ndarray) -> Model:
    """The model with its margins scaled and moved to be log odds, as if both classes were equally common.

    A logistic fit by Newton's method. Smoothed labels keep it finite where the classes don't overlap.
    """
    sizes = np.bincount(toxic, minlength=2)
    wanted = np.where(toxic == 1, (sizes[1] + 1) / (sizes[1] + 2), 1 / (sizes[0] + 2))
    weight = (1 / sizes)[toxic]
    unit = np.abs(margins).mean() + 1e-9
    inputs = np.stack([margins / unit, np.ones(len(margins))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        odds = 1 / (1 + np.exp(-(inputs @ line)))
        slope = inputs.T @ (weight * (odds - wanted)) + 1e-4 * line
        curve = (inputs * (weight * odds * (1 - odds))[:, None]).T @ inputs + 1e-4 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        line -= move * min(1, 2 / np.abs(move).max(initial=1e-9))
    scale, shift = line[0] / unit, line[1]
    return Model(model.weights * scale, model.bias * scale + shift)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    rows_per_class: int = ROWS_PER_CLASS,
    seed: int = SEED,
) -> Model | None:
    """A model of the labelled documents; ``None`` unless both classes have some.

    At most ``rows_per_class`` labels of each class are learnt from, picked by a hash of their id, and only texts
    of up to LONGEST characters. Labels other than 0 and 1, and those without a document, teach nothing.
    """
    label = F.col(f"`{label_column}`").cast("int").alias("toxic")
    known = labels.select(F.col(f"`{id_column}`").alias("id"), label).filter("id IS NOT NULL").distinct()
    picked = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for k in (0, 1)]
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), text_or_empty(text_column).alias("text"))
    texts = texts.filter(F.length("text") <= LONGEST).join(F.broadcast(picked[0].union(picked[1])), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = pa.array([bag.astype(np.int32) for bag in subwords(batch.column("text"))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("toxic"), bags], ["id", "toxic", "bag"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = texts.select("id", "toxic", "text").mapInArrow(read, f"id {kind}, toxic int, bag array<int>").toArrow()
    found = found.sort_by("id")
    toxic = found.column("toxic").to_numpy()
    bags = [bag.values.to_numpy() for bag in found.column("bag")]
    # Both parts get every class as long as it has two rows.
    turn = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic == 0)) % CALIBRATION == 2
    if min(np.bincount(toxic, minlength=2)) == 0:
        return None
    model = fit([bags[i] for i in np.flatnonzero(~turn)], toxic[~turn], seed)
    if min(np.bincount(toxic[turn], minlength=2)) == 0:
        return model
    return calibrated(model, np.array([margin(model, bags[i]) for i in np.flatnonzero(turn)]), toxic[turn])


def score(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: from 0 to 1, higher if the text is likelier toxic.

    Null texts count as empty, and empty texts get the score of a text without any sign. Without a model
    every score is 0. Repeated rows stay, and other columns are not read.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), text_or_empty(text_column).alias("text"))
    if model is None:
        return texts.select("id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([margin(shared.value, bag) for bag in subwords(batch.column("text"))], np.float64)
            scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    return texts.mapInArrow(weigh, f"id {docs.schema[id_column].dataType.simpleString()}, score double")
