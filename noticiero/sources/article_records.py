"""Article record files: JSON lines of articles, optionally with nested summary and chunks.

Writing nests each article's chunks as ARRAY<STRUCT<chunk_id, texto>> (chunks
in position order); reading uses an explicit schema, so a missing field reads
as null and nothing is inferred.  An article without an id gets
'art_' + its 0-based position in three digits, and a missing chunk list
explodes to no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARTICLE_RECORD_SCHEMA = (
    "id string, title string, link string, date string, text string, category string, summary string, "
    "chunks array<struct<chunk_id: string, texto: string>>"
)


def record_key(article_id: Column, pos: Column) -> Column:
    """The article id as text, or 'art_%03d' of the record's 0-based position when missing."""
    return F.coalesce(article_id.cast("string"), F.format_string("art_%03d", pos))


def nest_chunks(articles: DataFrame, chunks: DataFrame) -> DataFrame:
    """Articles (article_id, ...) with `chunks` = their chunk rows in pos order; [] when none.

    The chunks of one article are bounded by its text length.
    """
    per_article = chunks.groupBy("article_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "chunk_id", "texto"))),
            lambda c: F.struct(c["chunk_id"].alias("chunk_id"), c["texto"].alias("texto")),
        ).alias("chunks")
    )
    empty = F.array().cast("array<struct<chunk_id: string, texto: string>>")
    return articles.join(per_article, "article_id", "left").withColumn("chunks", F.coalesce(F.col("chunks"), empty))


def write_article_records(articles: DataFrame, path: str) -> None:
    """Write articles (article_id first) as UTF-8 JSON lines, replacing earlier output."""
    out = articles.withColumnRenamed("article_id", "id")
    out.write.mode("overwrite").option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path)


def read_article_records(spark: SparkSession, path: str) -> DataFrame:
    """Article records with the explicit schema (missing fields read as null)."""
    return spark.read.schema(ARTICLE_RECORD_SCHEMA).json(path)


def explode_chunks(records: DataFrame) -> DataFrame:
    """article id, pos, chunk_id, texto: one row per nested chunk (missing lists give no rows)."""
    return records.select(
        F.col("id").alias("article_key"), F.posexplode("chunks").alias("pos", "c")
    ).select("article_key", F.col("pos").cast("int"), F.col("c.chunk_id").alias("chunk_id"), F.coalesce(F.col("c.texto"), F.lit("")).alias("texto"))
