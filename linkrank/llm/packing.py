"""Packing documents into training sequences by first-fit decreasing.

Documents longer than a sequence are cut into full sequences and a rest. All pieces are dealt to
randomised groups of bounded size, and each group is packed on its own: longest piece first, into
the first sequence with room. A tournament tree over the free room finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import stored, text_or_empty
from linkrank.llm.tokens import Encoder

SEQUENCE = 2048
END_OF_DOCUMENT = 1
GROUP = 20_000  # pieces packed together, on average
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit(lengths: list[int], room: int) -> list[int]:
    """The bin of each item, in order, each going to the first bin with enough room left."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [room] * (2 * leaves)  # a node holds the most room of any bin below it
    bins = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < length:
                node += 1
        bins.append(node - leaves)
        tree[node] -= length
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins


def pieces(docs: DataFrame, id_column: str, text_column: str, sequence: int, tokenizer_dir: str | None) -> DataFrame:
    """Encode every text, end it with the end token and cut it to pieces of at most ``sequence``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            texts = batch.column("text").to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                rows += [
                    (doc_id, at, len(part := ids[at : at + sequence]), zlib.crc32(part.tobytes()), len(ids))
                    for at in range(0, len(ids), sequence)
                ]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, PIECES.replace(" bigint", "").split(", "))

    return docs.select(
        F.col(f"`{id_column}`").cast("bigint").alias("doc_id"), text_or_empty(text_column).alias("text")
    ).mapInArrow(cut, PIECES)


def pack(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence: int = SEQUENCE,
    group: int = GROUP,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per piece of a document: where it starts there, and where it lies in its sequence.

    Columns: doc_id, start, length, ids_crc32, doc_tokens (with the end token), sequence_id and
    offset. Null and empty texts are the end token alone; repeated rows are each packed.
    """
    cut = stored(pieces(docs, id_column, text_column, sequence, tokenizer_dir), "pieces")
    groups = max(1, round(cut.count() / group))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(
            ["length", "doc_id", "start"], ascending=[False, True, True], kind="stable", ignore_index=True
        )
        bins = np.array(first_fit(frame["length"].tolist(), sequence), np.int64)
        frame["sequence_id"] = frame.pop("pack_group") * 2**32 + bins
        frame["offset"] = frame.groupby("sequence_id")["length"].cumsum() - frame["length"]
        return frame

    dealt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit("pack")), F.lit(groups))
    # pandas would turn a column of ids with nulls into floats, which round large ids.
    whole = cut.withColumn("pack_group", dealt).withColumns(
        {"has_id": F.col("doc_id").isNotNull(), "doc_id": F.coalesce("doc_id", F.lit(0))}
    )
    packed = whole.groupBy("pack_group").applyInPandas(fill, PIECES + ", has_id boolean, sequence_id bigint, offset bigint")
    return packed.withColumn("doc_id", F.when(F.col("has_id"), F.col("doc_id"))).drop("has_id")
