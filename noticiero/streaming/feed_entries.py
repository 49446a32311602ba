"""Streaming ingest of RSS poll items into one entry per link.

Items are read as a file stream in landing order.  Items without title or link
are left out; items that land more than two hours after their poll are late
and are only counted.  Among the rest, the entry of a link is its first
appearance by (poll_ts, poll_id, item_pos), whatever the arrival order.

Each micro-batch writes, under its own batch id, the best candidate per link
it saw and its late count.  A replayed batch overwrites its own folder, so a
restart from the checkpoint neither loses nor repeats rows.  The entries table
is the minimum per link over all candidates: one shuffle on link with partial
aggregation, whatever the number of batches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.sources.rss import entry_category, entry_date

# An item that lands more than this long after its poll is late.
LATE_AFTER = "INTERVAL 2 HOURS"

ITEM_SCHEMA = (
    "poll_id bigint, feed_id bigint, poll_ts timestamp, landed_ts timestamp, item_pos int, title string, "
    "link string, published string, updated string, categories array<string>, description string"
)


def is_late(landed_ts: Column, poll_ts: Column) -> Column:
    return landed_ts > poll_ts + F.expr(LATE_AFTER)


def best_per_link(items: DataFrame) -> DataFrame:
    """link plus the earliest (poll_ts, poll_id, item_pos) item of that link."""
    first = F.min(
        F.struct("poll_ts", "poll_id", "item_pos", "title", "feed_id", "published", "updated", "categories")
    ).alias("b")
    return items.groupBy("link").agg(first).select("link", "b.*")


def _write_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(F.col("title").isNotNull() & F.col("link").isNotNull())
        late = is_late(F.col("landed_ts"), F.col("poll_ts"))
        best_per_link(valid.filter(~late)).write.mode("overwrite").parquet(
            os.path.join(table_path, "candidates", f"batch_id={batch_id}")
        )
        # keys, not counts: a later batch may deliver the same item again
        valid.groupBy("poll_id", "item_pos").agg(F.min(late).alias("late")).write.mode("overwrite").parquet(
            os.path.join(table_path, "delivered", f"batch_id={batch_id}")
        )

    return write


def run_feed_entries_stream(
    spark: SparkSession, source_path: str, checkpoint_path: str, table_path: str, files_per_batch: int = 1
) -> None:
    """Process every landed file not yet seen (trigger availableNow) and stop."""
    items = spark.readStream.schema(ITEM_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)
    query = (
        items.writeStream.foreachBatch(_write_batch(table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def feed_entries(spark: SparkSession, table_path: str) -> DataFrame:
    """The entries table: one row per link, first appearance, with date and category rules."""
    cands = spark.read.parquet(os.path.join(table_path, "candidates")).drop("batch_id")
    best = best_per_link(cands)
    return best.select(
        "link",
        "title",
        entry_date(F.col("published"), F.col("updated")).alias("date"),
        entry_category(F.col("categories")).alias("category"),
        F.col("feed_id").cast("bigint"),
        F.col("poll_id").cast("bigint"),
        F.col("item_pos").cast("int"),
        F.col("poll_ts").alias("first_poll_ts"),
    )


def late_items(spark: SparkSession, table_path: str) -> DataFrame:
    """late, items: how many items were left out as late, and all items; repeated deliveries count once."""
    delivered = spark.read.parquet(os.path.join(table_path, "delivered"))
    once = delivered.groupBy("poll_id", "item_pos").agg(F.min("late").alias("late"))
    return once.agg(F.count_if("late").alias("late"), F.count(F.lit(1)).alias("items"))
