"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.storage import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared scratch folder and read it back.

    This cuts the lineage at a copy that outlives any executor, and gives adaptive execution the
    true size of the table.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_sorting(df: DataFrame) -> DataFrame:
    """Mark the smaller side of a join with whole texts, whose size follows the corpus.

    The join then has one plan at every size, rather than a broadcast that only small corpora fit.
    """
    return df.hint("merge")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Identity of a document row: its id with a hash of its text; null ids compare as equal.

    Rows that agree in both are repeats of one document and are treated alike.
    """
    return F.struct(
        F.col(f"`{id_column}`").alias("id"), F.xxhash64(text_or_empty(text_column)).alias("text_hash")
    )
