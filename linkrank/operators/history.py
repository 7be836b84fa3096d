"""The history of every link over two crawls, and the link graph as it was at any time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import storage


def link_history(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per distinct link of both crawls: src, dst, valid_from, valid_to.

    Both crawls hold (src, dst, crawled_at). A page in ``second`` was fetched again at its earliest time there, and
    its rows there are all the links it then had; rows without ``dst`` only tell that it was fetched. A link that was
    gone by then ends at that time. All others are open: their ``valid_to`` is null.
    """
    never = F.lit(None).cast("timestamp")
    rows = first.select("src", "dst", F.col("crawled_at").alias("old"), never.alias("new")).union(
        second.select("src", "dst", never, "crawled_at")
    )
    links = rows.filter("dst IS NOT NULL").groupBy("src", "dst").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    # Stored, so that both sides of the join are shuffled on their own and a page with very many links can be split.
    fetched = storage.stored(second.groupBy("src").agg(F.min("crawled_at").alias("fetched")), "fetched-again")
    return links.join(fetched, "src", "left").select(
        "src", "dst", F.coalesce("old", "new").alias("valid_from"), F.when(F.col("new").isNull(), F.col("fetched")).alias("valid_to")
    )


def links_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The links (src, dst) that exist at ``time``: begun by then, and not ended yet."""
    moment = F.lit(time)
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select("src", "dst")


def links_at_times(history: DataFrame, times: DataFrame) -> DataFrame:
    """(time, src, dst): the link graph of every ``time`` in ``times``, which holds one row each.

    Times are dealt to the days they lie in, and a link to the days from its first to its last one that has a time.
    So links meet only the times of their own days, and a day's links are joined as any other equal keys.
    """
    days = times.select("time", F.to_date("time").alias("day"))
    asked = F.array_sort(F.collect_set("day"))
    # One row: the distinct days asked for, however many links there are.
    dealt = history.crossJoin(F.broadcast(days.agg(asked.alias("asked")))).withColumn(
        "day",
        F.explode(
            F.filter(
                "asked",
                lambda day: (day >= F.to_date("valid_from")) & (F.col("valid_to").isNull() | (day <= F.to_date("valid_to"))),
            )
        ),
    )
    exists = (F.col("valid_from") <= F.col("time")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("time")))
    return dealt.join(days, "day").filter(exists).select("time", "src", "dst")
