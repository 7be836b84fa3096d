"""Exact token statistics for every context limit, from a histogram of encoded lengths.

The texts are encoded once and only the number of documents per length is kept. Sums over the
longer (suffix) lengths then answer, for each limit: how many documents are longer, how many tokens
remain when texts are cut there, and which share of documents fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import stored, text_or_empty
from linkrank.llm.tokens import Encoder

BLOCK = 4096  # neighbouring lengths whose sums are taken in one task


def encoded_lengths(docs: DataFrame, text_column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of each text, in the column ``tokens``; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        for batch in batches:
            lengths = list(encoder.encode(batch.column(0).to_pylist(), with_ids=False))
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["tokens"])

    return docs.select(text_or_empty(text_column).alias("text")).mapInArrow(measure, "tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """For each length that occurs in ``lengths.tokens``, what a context limit of that size means.

    Columns: context_limit, documents (of exactly that length), documents_within, tokens_within,
    documents_longer, truncated_tokens (all texts cut to the limit), total_tokens and
    quantile (share of documents within the limit). An empty input gives no rows. For a limit
    between two rows, the documents are those of the row below it, and truncated_tokens grows by
    documents_longer for each further token.
    """
    counts = stored(lengths.groupBy("tokens").agg(F.count("*").alias("documents")), "length-histogram")
    counts = counts.withColumn("block", F.floor(F.col("tokens") / BLOCK))
    size = F.col("documents") * F.col("tokens")
    blocks = counts.groupBy("block").agg(
        F.sum("documents").alias("block_documents"), F.sum(size).alias("block_tokens")
    )
    upward = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    longer = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(upward), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("block_tokens").over(upward), F.lit(0)).alias("tokens_above"),
    )
    totals = blocks.agg(
        F.sum("block_documents").alias("total_documents"), F.sum("block_tokens").alias("total_tokens")
    )
    within_block = Window.partitionBy("block").orderBy(F.col("tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.join(longer, "block")
        .crossJoin(F.broadcast(totals))  # one row
        .withColumn(
            "documents_longer",
            F.col("documents_above") + F.coalesce(F.sum("documents").over(within_block), F.lit(0)),
        )
        .withColumn(
            "tokens_longer", F.col("tokens_above") + F.coalesce(F.sum(size).over(within_block), F.lit(0))
        )
        .select(
            F.col("tokens").alias("context_limit"),
            "documents",
            (F.col("total_documents") - F.col("documents_longer")).alias("documents_within"),
            (F.col("total_tokens") - F.col("tokens_longer")).alias("tokens_within"),
            "documents_longer",
            (
                F.col("total_tokens") - F.col("tokens_longer") + F.col("documents_longer") * F.col("tokens")
            ).alias("truncated_tokens"),
            "total_tokens",
            (1 - F.col("documents_longer") / F.col("total_documents")).alias("quantile"),
        )
    )
