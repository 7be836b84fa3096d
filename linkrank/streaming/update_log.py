"""Exactly-once tables maintained by streaming queries.

A micro-batch writes its rows into its own folder ``<table>/batch_id=<n>``, replacing whatever an
earlier attempt of the same batch left there. Structured Streaming replays a failed batch with
the same data and the same state, so a replay rewrites identical rows into the same folder, and
nothing is lost or counted twice across stops and restarts.

Two kinds of table are kept this way:

* an append table (every batch adds new rows), read back by dropping ``batch_id``;
* an update log of a keyed aggregate in update mode (every batch writes the keys it changed,
  with their new values), read back by taking each key's row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank import storage


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table``, idempotently for ``batch_id``."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows appended to ``table``; an empty table when no batch wrote yet."""
    if not storage.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*schema.fieldNames())


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str], schema: StructType) -> DataFrame:
    """The current value of every key of an update log: its row from the latest batch."""
    if not storage.exists(spark, table):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(table)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
