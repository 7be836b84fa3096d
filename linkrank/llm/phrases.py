"""Mining collocations: phrases whose words occur together far more often than their parts would.

Each word opens one window of at most LONGEST words, padded where its piece of text ends. Only these windows are
counted. They are then added up over ever shorter prefixes, which gives the count of every phrase, of every
word and of all words of a language.

A phrase is never more frequent than two neighbouring words in it. Pairs are therefore counted first, by hash, and
a window ends before the first pair that is too rare. The frequent pairs travel as a bitmap of bounded size. It
can hold others by chance, so it saves work and never decides a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import stored, text_or_empty
from linkrank.llm.words import FOLDED_CODES, Texts, chunks, codes, hashes, mix, runs

LONGEST = 4
LEAST_COUNT = 30
PER_LANGUAGE = 2000
SCALE = 2_000_000
SWALLOWED = 80  # percent of a phrase's places that lie within one longer phrase, for it to go
NO_LANGUAGE = "und"
MOST_BITS = 27  # the bitmap holds at most 2 ** 27 bits: 16 MB
BITS_PER_PAIR = 32

_BREAKS = np.zeros(256, np.int32)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = 1
_IN_WORD = _BREAKS == 0
_IN_WORD[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_COLUMNS = [f"word_{k + 1}" for k in range(LONGEST)]
_COUNTED = "lang string, " + ", ".join(f"{name} string" for name in _COLUMNS) + ", places bigint"


def _words(texts: Texts, salts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends, rows and hashes of all words, and the hashes of the pairs they begin (0: none).

    Only pairs within one piece of text count. ``salts`` tells the languages of the rows apart.
    """
    starts, ends = runs(_IN_WORD[texts.data], texts.edges)
    word = hashes(texts.data, FOLDED_CODES, starts, ends)
    row = np.repeat(np.arange(len(texts.edges) - 1), np.diff(texts.per_row(starts)))
    piece = np.cumsum(_BREAKS[texts.data])[starts] if len(starts) else starts
    together = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    pair = np.zeros(len(word), np.uint64)
    factors = codes(2) | np.uint64(1)
    pair[:-1] = np.where(together, mix(word[:-1] * factors[0] + word[1:] * factors[1] + salts[row[:-1]]), 0)
    return starts, ends, row, word, pair


def _frequent_pairs(texts: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """A bitmap over the first bits of a pair's hash, as 64-bit slots, and the number of these bits.

    Every pair with at least ``least`` places has its bit set.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = batch.column("salt").to_numpy().view(np.uint64)
            for part in chunks(batch.column("text")):
                pair = _words(part, salts[part.first_row :])[-1]
                found, places = np.unique(pair[pair != 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(places)], ["pair", "places"])

    counted = texts.select("salt", "text").mapInArrow(count, "pair bigint, places bigint").groupBy("pair")
    frequent = stored(counted.agg(F.sum("places").alias("places")).filter(F.col("places") >= least).select("pair"), "pairs")
    bits = min(MOST_BITS, max(6, (frequent.count() * BITS_PER_PAIR).bit_length()))
    place = F.shiftrightunsigned("pair", 64 - bits)
    mask = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - bits}) & 63 as int))")
    slots = frequent.groupBy(F.shiftright(place, 6).alias("slot")).agg(F.bit_or(mask).alias("mask")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[slots.column("slot").to_numpy()] = slots.column("mask").to_numpy().view(np.uint64)
    return bitmap, bits


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, given: np.ndarray) -> pa.Array:
    """The stretches of UTF-8 ``data`` as an Arrow column, null where not ``given``."""
    length = np.where(given, ends - starts, 0)
    edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    picked = data[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], length)]
    valid = pa.py_buffer(np.packbits(given, bitorder="little"))
    return pa.Array.from_buffers(pa.string(), len(starts), [valid, pa.py_buffer(edges), pa.py_buffer(picked)])


def _windows(texts: DataFrame, least: int) -> DataFrame:
    """How many places each padded window opens at, per language."""
    bitmap, bits = _frequent_pairs(texts, least)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = batch.column("salt").to_numpy().view(np.uint64)
            for part in chunks(batch.column("text")):
                starts, ends, row, word, pair = _words(part, salts[part.first_row :])
                place = pair >> np.uint64(64 - bits)
                goes_on = (shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                goes_on &= pair != 0
                key = mix(word ^ salts[part.first_row :][row])
                more = [np.ones(len(word), bool)]
                for k in range(1, LONGEST):
                    longer = more[-1].copy()
                    longer[: len(word) - k + 1] &= goes_on[k - 1 :]
                    at = np.flatnonzero(longer)
                    key[at] = mix(key[at] * np.uint64(3) + word[at + k])
                    more.append(longer)
                _, first, places = np.unique(key, return_index=True, return_counts=True)
                text = _LOWER[part.data]
                columns = []
                for k, given in enumerate(more):
                    at = np.minimum(first + k, len(word) - 1)
                    columns.append(_strings(text, starts[at], ends[at], given[first]))
                lang = batch.column("lang").take(pa.array(part.first_row + row[first]))
                yield pa.RecordBatch.from_arrays([lang, *columns, pa.array(places)], ["lang", *_COLUMNS, "places"])

    # Windows that open with the same two words meet in one partition, so all their prefixes can be added up there.
    opened = texts.mapInArrow(count, _COUNTED).repartition("lang", *_COLUMNS[:2])
    return opened.groupBy("lang", *_COLUMNS).agg(F.sum("places").alias("places"))


def phrase_counts(docs: DataFrame, text_column: str, lang_column: str, least: int) -> DataFrame:
    """(lang, phrase, words, places) of all phrases of 1 to LONGEST words with at least ``least`` places.

    The row with no words and an empty phrase holds the number of all words of its language.
    """
    lang = F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), text_or_empty(text_column).alias("text"))
    filled = F.size(F.array_compact(F.array(*_COLUMNS)))
    words = F.col("words")
    # The first two columns stay as they are, even for single words, so this needs no other shuffle.
    prefixes = (
        _windows(texts, least)
        .select("*", F.explode(F.sequence(F.lit(1), filled)).alias("words"))
        .withColumns({name: F.when(words > k, F.col(name)) for k, name in enumerate(_COLUMNS) if k > 1})
        .groupBy("lang", *_COLUMNS, "words")
        .agg(F.sum("places").alias("places"))
        .filter((words == 1) | (F.col("places") >= least))
    )
    # What is left are frequent phrases, and single words once for each frequent pair that they open.
    phrase = F.when(words == 0, "").when(words == 1, F.col(_COLUMNS[0])).otherwise(F.concat_ws(" ", *_COLUMNS))
    return (
        prefixes.withColumn("words", F.explode(F.when(words == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array("words"))))
        .groupBy("lang", phrase.alias("phrase"), "words")
        .agg(F.sum("places").alias("places"))
        .filter((F.col("places") >= least) | (words == 0))
    )


def _scored(counts: DataFrame) -> DataFrame:
    """Candidates with the counts of the parts at their weakest cut, and the score of that cut."""
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    parts = F.split("phrase", " ")
    cuts = counts.filter("words > 1").select("*", cut)
    cuts = cuts.select(
        *counts.columns,
        "cut",
        F.array_join(F.slice(parts, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(parts, F.col("cut") + 1, F.col("words")), " ").alias("rest"),
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("places").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("places").alias("r"))
    exact = f"(cast(places as decimal(20, 0)) * {SCALE}) div (cast(l as decimal(20, 0)) + r)"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r"))
    return (
        cuts.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "words", "places")
        .agg(weakest.alias("weakest"))
        .select("lang", "phrase", "words", "places", "weakest.l", "weakest.r", "weakest.score")
    )


def _within_longer(counts: DataFrame) -> DataFrame:
    """For phrases that lie in a longer candidate, the places of the most frequent such candidate."""
    parts = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(parts, at, size), " ")
            ),
        )
    )
    longer = counts.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "places")
    return longer.groupBy("lang", "phrase").agg(F.max("places").alias("longer"))


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least: int = LEAST_COUNT,
    per_language: int = PER_LANGUAGE,
) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to LONGEST words and ``a >= least`` places; they don't cross punctuation or line breaks, and A-Z
    count as a-z. ``l`` and ``r`` count the two parts of the phrase where it holds together least, ``n`` all
    words of the language. A phrase goes if most of its places lie within one longer phrase. Null texts have
    no words, a null language is ``und``, and repeated rows count each time. Other columns are not read. Without phrases
    the result is empty.
    """
    counts = stored(phrase_counts(docs, text_column, lang_column, least), "phrase-counts")
    totals = counts.filter("words = 0").select("lang", F.col("places").alias("n"))
    swallowed = F.coalesce(F.col("longer") * 100 >= F.col("places") * SWALLOWED, F.lit(False))
    kept = _scored(counts).join(_within_longer(counts), ["lang", "phrase"], "left").filter(~swallowed)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("places"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= per_language)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint"), "phrase", F.col("places").alias("a"), "l", "r", "n", "score")
    )
