"""Vector tables: current vector per chunk, width audit, normalization, exact index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticiero.functions.hashing import l2_normalized
from noticiero.operators.sequence import number_rows

INDEX_WIDTH = 64


def rejection_reason(embedding: str = "embedding", width: int = INDEX_WIDTH) -> F.Column:
    e = F.col(embedding)
    return F.when(e.isNull(), "null").when(F.size(e) != width, "wrong_width")


def rejected_vectors(chunk_vectors: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """Rows left out of vector work, with reason 'null' or 'wrong_width'."""
    r = rejection_reason(width=width)
    return chunk_vectors.filter(r.isNotNull()).select("chunk_id", "article_id", "embedded_ts", r.alias("reason"))


def rejection_counts(chunk_vectors: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    return rejected_vectors(chunk_vectors, width).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def accepted_vectors(chunk_vectors: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    return chunk_vectors.filter(rejection_reason(width=width).isNull())


def current_chunk_vectors(chunk_vectors: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """The latest valid embedding per chunk_id, values unchanged.

    Rows equal in (chunk_id, embedded_ts) are copies, so max_by is exact; it
    aggregates partially, so a chunk re-embedded many times stays cheap.
    """
    ok = accepted_vectors(chunk_vectors, width)
    best = ok.groupBy("chunk_id").agg(
        F.max_by(F.struct("article_id", "model", "embedding"), F.col("embedded_ts")).alias("w")
    )
    return best.select(
        "chunk_id",
        F.col("w.article_id").cast("bigint").alias("article_id"),
        F.col("w.model").alias("model"),
        F.col("w.embedding").alias("embedding"),
    )


def vector_width_audit(chunk_vectors: DataFrame) -> DataFrame:
    """Rows and all-zero rows per embedding width (null width for null vectors)."""
    width = F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int")
    zero = F.coalesce(F.forall("embedding", lambda x: x == 0), F.lit(False))
    return chunk_vectors.groupBy(width.alias("width")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(F.col("embedding").isNotNull() & zero).cast("bigint").alias("zero_rows"),
    )


def l2_normalize_vectors(current: DataFrame) -> DataFrame:
    """chunk_id, embedding scaled to unit length (norm in double); zeros stay zeros."""
    return current.select("chunk_id", l2_normalized(F.col("embedding")).alias("embedding"))


def index_rows(chunk_vectors: DataFrame, start: int = 0, width: int = INDEX_WIDTH) -> DataFrame:
    """Accepted rows numbered from `start` in (embedded_ts, chunk_id) order."""
    ok = accepted_vectors(chunk_vectors, width).select("chunk_id", "embedded_ts", "embedding")
    numbered = number_rows(ok, ["embedded_ts", "chunk_id"], "position", start=start)
    return numbered.select("position", "chunk_id", "embedding")


def append_vector_index(chunk_vectors: DataFrame, width: int = INDEX_WIDTH) -> DataFrame:
    """The exact index built by appending every accepted row in arrival order."""
    return index_rows(chunk_vectors, 0, width)


def append_to_index(spark, index_path: str, new_rows: DataFrame, width: int = INDEX_WIDTH) -> int:
    """Append a batch to the persisted index at index_path; returns rows appended.

    Positions continue after the largest position already stored, so appending
    two halves split by embedded_ts gives the same table as one append.
    """
    from noticiero.sources.sinks import path_exists

    start = 0
    if path_exists(spark, index_path):
        top = spark.read.parquet(index_path).agg(F.max("position")).first()[0]
        start = 0 if top is None else int(top) + 1
    batch = index_rows(new_rows, start, width)
    batch.write.mode("append").parquet(index_path)
    return spark.read.parquet(index_path).filter(F.col("position") >= start).count()
