"""Streaming append of chunk vectors to the exact vector index.

Each micro-batch rejects null and wrong-width vectors (counted by reason) and
appends the others with their embedding time.  Positions are given when the index is read,
in (embedded_ts, chunk_id) order over all batches, so they do not depend on how the stream was cut
into files and batches.  A replayed batch overwrites its own folders with the
same rows, so a restart neither loses nor repeats entries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.operators.sequence import number_rows
from noticiero.operators.vectors import INDEX_WIDTH, rejection_reason

VECTOR_SCHEMA = "chunk_id string, article_id bigint, embedded_ts timestamp, model string, embedding array<float>"


def _write_batch(table_path: str, width: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn("_reason", rejection_reason("embedding", width))
        tagged.filter(F.col("_reason").isNotNull()).groupBy(F.col("_reason").alias("reason")).count().write.mode(
            "overwrite"
        ).parquet(os.path.join(table_path, "rejected", f"batch_id={batch_id}"))
        accepted = tagged.filter(F.col("_reason").isNull()).select("chunk_id", "embedded_ts", "embedding")
        accepted.write.mode("overwrite").parquet(os.path.join(table_path, "index", f"batch_id={batch_id}"))

    return write


def run_index_stream(
    spark: SparkSession,
    source_path: str,
    checkpoint_path: str,
    table_path: str,
    files_per_batch: int = 1,
    width: int = INDEX_WIDTH,
) -> None:
    """Append every landed vector file not yet seen (trigger availableNow) and stop."""
    vectors = spark.readStream.schema(VECTOR_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)
    query = (
        vectors.writeStream.foreachBatch(_write_batch(table_path, width))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def index_table(spark: SparkSession, table_path: str) -> DataFrame:
    """position, chunk_id, embedding of every appended vector."""
    rows = spark.read.parquet(os.path.join(table_path, "index")).select("chunk_id", "embedded_ts", "embedding")
    return number_rows(rows, ["embedded_ts", "chunk_id"], "position", start=0).select("position", "chunk_id", "embedding")


def rejected_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(table_path, "rejected")).groupBy("reason").agg(F.sum("count").alias("rows"))
