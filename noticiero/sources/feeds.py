"""The configured feed list (crawl order) that the scraping jobs take as a parameter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def config_feed_list(feeds: DataFrame) -> DataFrame:
    """Active feeds numbered 1.. in ascending feed_order.

    The feed list is configuration (a handful of rows), so one ordered window
    over it is cheap; it is never used on data that grows with the corpus.
    """
    w = Window.orderBy("feed_order", "feed_id")
    return (
        feeds.filter(F.col("active"))
        .select(
            F.row_number().over(w).cast("int").alias("position"),
            F.col("feed_id").cast("bigint"),
            F.col("feed_order").cast("int"),
            "kind",
            "url",
        )
    )


def feed_crediting(feeds: DataFrame) -> DataFrame:
    """(feed_id, feed_order, kind) of active feeds, the small side of entry joins."""
    return feeds.filter(F.col("active")).select("feed_id", "feed_order", "kind")
