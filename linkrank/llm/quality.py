"""Quality rules: statistics of each text, and lines that too many documents of a host share.

A line that stands in more than ``max_documents`` documents of one host is navigation, a licence
or other boilerplate, not content. Such lines are removed, and a document left with fewer than
``min_words`` words is rejected, as is one that fails the plain rules on its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import by_sorting, row_key, spare_name, stored, text_or_empty
from linkrank.llm.words import (
    BYTE_CODES,
    FOLDED_CODES,
    IN_WORD,
    Texts,
    chunks,
    counted,
    hashes,
    mix,
    runs,
    windows,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_DOCUMENTS = 20
WINDOW = 5
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FACTS = ", ".join(
    ["id bigint", "host string", "text_hash bigint"]
    + [f"{name} bigint" for name in _COUNTS]
    + ["line_hashes array<bigint>", "line_words array<int>", "line_numbers array<int>"]
)


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it does so earlier."""
    distinct, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(keys), bool)
    earlier[first] = False
    return (count > 1)[which], earlier


def _facts(texts: Texts) -> dict[str, pa.Array]:
    data, edges = texts.data, texts.edges
    starts, ends = runs(IN_WORD[data], edges)
    row_of_word = np.searchsorted(edges, starts, "right") - 1
    rows = np.arange(len(edges) - 1)

    found = windows(hashes(data, BYTE_CODES, starts, ends), WINDOW)
    inside = np.flatnonzero(row_of_word[: len(found)] == row_of_word[WINDOW - 1 :][: len(found)])
    repeated, _ = _seen_before(found[inside] ^ mix(row_of_word[inside].astype(np.uint64)))
    covered = np.zeros(len(starts), bool)
    for k in range(WINDOW):
        covered[inside[repeated] + k] = True

    line_starts, line_ends = runs(data != 10, edges)
    low, high = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = high > low
    line_starts, line_ends, low, high = line_starts[full], line_ends[full], low[full], high[full]
    row_of_line = np.searchsorted(edges, line_starts, "right") - 1
    exact = hashes(data, BYTE_CODES, line_starts, line_ends) ^ mix(row_of_line.astype(np.uint64))
    _, duplicate = _seen_before(exact)
    folded = hashes(hashes(data, FOLDED_CODES, starts, ends), None, low, high)
    breaks = np.flatnonzero(data == 10)
    number = np.searchsorted(breaks, line_starts) - np.searchsorted(breaks, edges)[row_of_line]

    def per_row(flags: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner[flags], minlength=len(rows))

    offsets = np.searchsorted(row_of_line, np.arange(len(rows) + 1)).astype(np.int32)
    in_word = IN_WORD[data]
    counts = [
        per_row(slice(None), row_of_word),
        counted(in_word & _STARTS_CHARACTER[data], edges),
        counted(_SYMBOL[data], edges),
        per_row(duplicate, row_of_line),
        per_row(covered, row_of_word),
    ]
    return dict(zip(_COUNTS, (pa.array(c.astype(np.int64)) for c in counts), strict=True)) | {
        "line_hashes": pa.ListArray.from_arrays(offsets, folded.view(np.int64)),
        "line_words": pa.ListArray.from_arrays(offsets, (high - low).astype(np.int32)),
        "line_numbers": pa.ListArray.from_arrays(offsets, number.astype(np.int32)),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch.column("text")):
            part = batch.slice(texts.first_row, len(texts.edges) - 1)
            yield pa.RecordBatch.from_pydict(
                {name: part.column(name) for name in ("id", "host", "text_hash")} | _facts(texts)
            )


def judge(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """One row per row of ``docs`` with its statistics and the verdict.

    Columns: ``id`` and ``text_hash`` (the document), ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``boilerplate_lines`` (numbers of the
    removed lines, from 0), ``words_left`` and ``kept``.

    Lines compare without case and white space. Copies of a document count once, however many
    there are: rows with the same set of lines are taken as one document.
    Null texts are empty and fail; null hosts form one host; repeated rows are each judged.
    """
    facts = stored(
        docs.select(
            F.col(f"`{id_column}`").cast("bigint").alias("id"),
            F.col(f"`{host_column}`").cast("string").alias("host"),
            row_key(id_column, text_column)["text_hash"].alias("text_hash"),
            text_or_empty(text_column).alias("text"),
        ).mapInArrow(_measure, FACTS),
        "line-facts",
    ).withColumn("row", F.monotonically_increasing_id())

    copies = F.xxhash64(F.sort_array(F.array_distinct("line_hashes")))
    common = stored(
        facts.select("host", copies.alias("copies"), F.explode(F.array_distinct("line_hashes")).alias("line"))
        .distinct()
        .groupBy("host", "line")
        .count()
        .filter(F.col("count") > max_documents)
        .select(F.col("host").alias("common_host"), F.col("line").alias("common_line")),
        "common-lines",
    )
    lines = facts.select(
        "row", "host", F.inline(F.arrays_zip("line_hashes", "line_words", "line_numbers"))
    )
    removed = (
        lines.join(
            common,
            F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line_hashes") == F.col("common_line")),
        )
        .groupBy("row")
        .agg(F.sum("line_words").alias("words"), F.sort_array(F.collect_list("line_numbers")).alias("lines"))
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.col("n_words") - F.coalesce("words", F.lit(0))
    return (
        facts.join(removed, "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("words_left", left)
        .withColumn("kept", ~failed & (left >= min_words))
        .withColumn("boilerplate_lines", F.coalesce("lines", F.array().cast("array<int>")))
        .select("id", "text_hash", *_COUNTS, "base_failed", "boilerplate_lines", "words_left", "kept")
    )


def clean(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **rules) -> DataFrame:
    """The documents that ``judge`` keeps, without their boilerplate lines; columns stay as they are."""
    key = spare_name(docs, "row_key")
    verdicts = (
        judge(docs, id_column, text_column, **rules)
        .filter("kept")
        .groupBy(F.struct("id", "text_hash").alias(key))
        .agg(F.first("boilerplate_lines").alias(spare_name(docs, "boilerplate")))
    )
    boilerplate = verdicts.columns[1]
    text = f"`{text_column}`"
    lines = F.split(text, "\n")
    cleaned = F.when(F.size(boilerplate) == 0, F.col(text)).otherwise(
        F.array_join(F.filter(lines, lambda line, at: ~F.array_contains(boilerplate, at)), "\n")
    )
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    return keyed.join(by_sorting(verdicts), key).withColumn(text_column, cleaned).select(*[f"`{c}`" for c in docs.columns])
