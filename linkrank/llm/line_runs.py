"""Removal of repeated passages by winnowing over words.

Among any WIDTH neighbouring words, the one with the smallest hash is selected as an anchor, and the
words from there on are its fingerprint. Two equal passages of ``min_words`` words select the same
anchor, so none is missed, and only a small part of all words is compared across the corpus.

Anchors that share a fingerprint are first compared with all words within their reach, which settles
the inside of long matches. Where these words differ, every stretch of ``min_words`` words around the
anchor is compared, which finds the ends of each match word by word. The first place, by document id and
position, keeps its words; they are deleted in all later ones, within lines as well as across them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.llm.shared import by_sorting, row_key, spare_name, stored, text_or_empty
from linkrank.llm.words import BYTE_CODES, IN_WORD, Texts, chunks, hashes, runs

MIN_WORDS = 50
_DOCUMENT = ["id", "text_hash"]
_POSITION = np.uint64((1 << 32) - 1)  # bits of a packed word that hold its position


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of the first word of each row, with the end at last."""
    starts, ends = runs(IN_WORD[texts.data], texts.edges)
    return hashes(texts.data, BYTE_CODES, starts, ends), texts.per_row(starts)


def _stretches(words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return hashes(words, None, low, high + 1).view(np.int64)


def _anchor_rows(texts: Texts, min_words: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row number of each anchor, and its columns ``low``, ``high``, ``fingerprint``, ``content``.

    The stretches of ``min_words`` words within the words ``low`` to ``high`` select the anchor;
    ``content`` is the hash of all these words.
    """
    width = 1 << max(0, (2 * min_words // 3).bit_length() - 1)
    words, first = _word_hashes(texts)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(words), dtype=np.uint64)
    smallest = (words & ~_POSITION) | place
    for reach in (1 << k for k in range(width.bit_length() - 1)):
        smallest = np.minimum(smallest[:-reach], smallest[reach:])

    low = np.flatnonzero(first[row + 1] - place.astype(np.int64) >= min_words)
    anchor = (smallest[low] & _POSITION).astype(np.int64)
    changes = np.flatnonzero(np.diff(anchor, prepend=-1))
    high = np.append(low[changes[1:] - 1], low[-1:]) + min_words - 1
    low, anchor = low[changes], anchor[changes]
    row = row[low]
    return row, {
        "low": (low - first[row]).astype(np.int32),
        "high": (high - first[row]).astype(np.int32),
        "fingerprint": _stretches(words, anchor, anchor + min_words - width),
        "content": _stretches(words, low, high),
    }


def _window_rows(texts: Texts, anchors: pa.ListArray, min_words: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Every stretch of ``min_words`` words around the anchors of each row, which are sorted; columns as above."""
    words, first = _word_hashes(texts)
    around = anchors.flatten()
    low, high, fingerprint = (around.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    count = high - low + 2 - min_words
    row = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy()).repeat(count)
    low = np.arange(count.sum()) + (low - (np.cumsum(count) - count)).repeat(count)
    return row, {
        "low": low.astype(np.int32),
        "high": (low + min_words - 1).astype(np.int32),
        "fingerprint": fingerprint.repeat(count),
        "content": _stretches(words, low + first[row], low + first[row] + min_words - 1),
    }


def _places(texts: DataFrame, min_words: int) -> DataFrame:
    """The anchors of whole texts or, where these come with ``anchors``, the stretches around them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column("text")):
                if "anchors" in batch.schema.names:
                    anchors = batch.column("anchors").slice(part.first_row, len(part.edges) - 1)
                    row, found = _window_rows(part, anchors, min_words)
                else:
                    row, found = _anchor_rows(part, min_words)
                owner = pa.array(row + part.first_row)
                yield pa.RecordBatch.from_pydict({name: batch.column(name).take(owner) for name in _DOCUMENT} | found)

    found = "low int, high int, fingerprint bigint, content bigint"
    schema = StructType(texts.select(*_DOCUMENT).schema.fields + StructType.fromDDL(found).fields)
    return texts.mapInArrow(find, schema)


def _shared_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """The anchors whose fingerprint stands in several places; ``varied`` if the words around it differ."""
    anchors = stored(_places(texts.select("key.*", "text"), min_words), "anchors")
    place = F.xxhash64(*_DOCUMENT, "low")
    shared = (
        anchors.groupBy("fingerprint")
        .agg(
            (F.min(place) != F.max(place)).alias("shared"),
            (F.min("content") != F.max("content")).alias("varied"),
        )
        .filter("shared")
        .drop("shared")
    )
    return stored(anchors.join(stored(shared, "shared-fingerprints"), "fingerprint"), "shared-anchors")


def _windows(texts: DataFrame, anchors: DataFrame, min_words: int) -> DataFrame:
    """The stretches of ``min_words`` words around varied anchors, of equal surroundings only the first."""
    around = stored(
        anchors.filter("varied")
        .groupBy("fingerprint", "content")
        .agg(F.min(F.struct(*_DOCUMENT, "low", "high")).alias("first"))
        .groupBy("first.id", "first.text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("first.low", "first.high", "fingerprint"))).alias("anchors"))
        .select(F.struct(*_DOCUMENT).alias("key"), "anchors"),
        "varied-anchors",
    )
    return _places(texts.join(by_sorting(around), "key").select("key.*", "text", "anchors"), min_words)


def _deletions(windows: DataFrame, min_words: int) -> DataFrame:
    """Ranges of words that repeat an earlier place, as (id, text_hash, low, high).

    Where a text repeats itself with an overlap, the first ``min_words`` words stay.
    """
    place = F.struct(*_DOCUMENT, "low", "high")
    shared = stored(
        windows.groupBy("fingerprint", "content")
        .agg(F.min(place).alias("first"), F.count("*").alias("places"))
        .filter("places > 1")
        .drop("places"),
        "shared-windows",
    )
    same_document = F.struct(*_DOCUMENT) == F.struct("first.id", "first.text_hash")
    low = F.when(same_document, F.greatest("low", F.col("first.low") + min_words)).otherwise(F.col("low"))
    return (
        windows.join(shared, ["fingerprint", "content"])
        .filter(place != F.col("first"))
        .select(*_DOCUMENT, low.alias("low"), "high")
        .filter("low <= high")
    )


def _merged(ranges: DataFrame) -> DataFrame:
    """Overlapping and adjoining ranges merged, as one list of disjoint ``runs`` per document."""
    order = Window.partitionBy(*_DOCUMENT).orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("opens", F.coalesce(F.col("low") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_DOCUMENT, "run")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy(*_DOCUMENT)
        .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("runs"))
    )


def _without(text: Column, runs: Column) -> Column:
    """``text``, which begins and ends with a line break, without the words in ``runs``.

    Lines that lose all their words go as a whole. What is left of others stays on its line.
    """

    def has_break(part: Column) -> Column:
        return F.contains(part, F.lit("\n"))

    def joined(pieces: Column, start: Column, end: Column) -> Column:
        return F.array_join(F.slice(pieces, start + 1, end - start), "")

    def space(piece: Column) -> Column:
        return F.regexp_extract(piece, r"^\s*", 0)

    def between(pieces: Column, run: Column) -> Column:
        """The white space that takes the place of a run and of the white space around it."""
        before, after = space(pieces[run["low"]]), space(pieces[run["high"] + 1])
        return (
            F.when(
                has_break(before) & has_break(after),
                F.concat(F.regexp_extract(before, r"(?s)^.*\n", 0), F.regexp_extract(after, r"(?s)\n(.*)", 1)),
            )
            .when(has_break(before), before)
            .when(has_break(after), after)
            .when(has_break(joined(pieces, run["low"] + 1, run["high"] + 1)), F.lit("\n"))
            .otherwise(after)
        )

    def rest(pieces: Column) -> Column:
        """The text before the first run, then for each run what replaces it and the text up to the next."""
        parts = F.transform(
            runs,
            lambda run, at: F.concat(
                between(pieces, run),
                F.regexp_replace(
                    joined(pieces, run["high"] + 1, F.coalesce(F.get(runs, at + 1)["low"], F.size(pieces))), r"^\s+", ""
                ),
            ),
        )
        return F.concat(joined(pieces, F.lit(0), runs[0]["low"]), F.array_join(parts, ""))

    # Each word with the white space before it, and the white space at the end.
    return _once(F.regexp_extract_all(text, F.lit(r"\s*+\S++|\s++"), F.lit(0)), rest)


def remove_repeated_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` without the passages of at least ``min_words`` words that repeat an earlier place.

    All columns stay, and ``removed_lines`` (replacing a column of that name) counts the lines by
    which each text got shorter; a passage within a line counts none. Words compare without case,
    whatever white space is between them. Null texts stay null. Rows that agree in id and text are
    one document and are treated alike. A text that is wholly a repeat becomes empty.
    """
    texts = docs.select(row_key(id_column, text_column).alias("key"), F.lower(text_or_empty(text_column)).alias("text"))
    anchors = _shared_anchors(texts, min_words)
    windows = stored(_windows(texts, anchors, min_words), "word-windows")
    runs = _merged(_deletions(anchors, min_words).union(_deletions(windows, min_words)))
    key, found = spare_name(docs, "row_key"), spare_name(docs, "runs")
    runs = stored(runs.select(F.struct(*_DOCUMENT).alias(key), F.col("runs").alias(found)), "repeated-runs")

    text = F.col(f"`{text_column}`")
    whole = F.concat(F.lit("\n"), text.cast("string"), F.lit("\n"))
    breaks = F.lit("\n")
    result = F.when(
        F.col(found).isNotNull(),
        _once(
            _without(whole, F.col(found)),
            lambda left: F.struct(
                F.substring(left, F.lit(2), F.length(left) - 2).alias("text"),
                (F.regexp_count(whole, breaks) - F.regexp_count(left, breaks)).cast("long").alias("lines"),
            ),
        ),
    )
    return (
        docs.withColumn(key, row_key(id_column, text_column))
        .join(by_sorting(runs), key, "left")
        .withColumn(found, result)
        .withColumn(text_column, F.when(F.col(found).isNull(), text).otherwise(F.col(found)["text"]))
        .withColumn("removed_lines", F.coalesce(F.col(found)["lines"], F.lit(0).cast("long")))
        .drop(key, found)
    )
