"""Jobs that take a model: any Python function, called on the executors.

backfill_summaries fills the gaps that earlier model calls left.
run_model_chunks is the whole chunk job with a chunking model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.functions.hashing import hashed_embedding
from noticiero.operators import labels as L
from noticiero.operators.sequence import number_rows
from noticiero.operators.summaries import attach_summaries
from noticiero.operators.text import latest_replies
from noticiero.plans.clustering import cluster_vectors
from noticiero.plans.model_calls import model_chunks, model_summaries
from noticiero.plans.rewrite import cluster_members_long
from noticiero.plans.runs import run_folder
from noticiero.sources.article_records import explode_chunks, nest_chunks, read_article_records, write_article_records
from noticiero.sources.sinks import write_table
from noticiero.sources.tables import read_tables


def lead_sentence(title: str | None, text: str | None, **settings: object) -> str:
    """A summarizer without a model: the first sentence of the text; fails if there is none."""
    for piece in re.split(r"(?<=[.!?…])[ \t\r\n]+", text or ""):
        if piece.strip():
            return piece.strip()
    raise ValueError("the text has no sentence")


def backfill_summaries(
    articles: DataFrame, summaries: DataFrame, model: Callable[..., str], ledger: str, **settings: object
) -> tuple[DataFrame, dict[str, int]]:
    """article_id, title, summary, source for every article, and the counts of calls and failures.

    Articles keep a landed summary that is not ''.  For the others
    model(title, text, max_tokens=..., **settings) is called (max_tokens has a default).  source is 'landed', 'model', or 'failed' with
    summary ''.  Answers are kept in the folder `ledger`: run again, the job calls the model only for articles that failed
    or are new.
    """
    attached = attach_summaries(articles, summaries).select("article_id", "title", "text", "summary")
    landed = attached.filter("summary != ''").select("article_id", "title", "summary", F.lit("landed").alias("source"))
    missing = attached.filter("summary = ''").drop("summary")
    called, counts = model_summaries(missing, model, ledger, **settings)
    source = F.when(F.col("model_ok"), "model").otherwise("failed").alias("source")
    return landed.unionByName(called.select("article_id", "title", "summary", source)), counts


def run_backfill_summaries(
    spark: SparkSession, root: str, out_dir: str, model: Callable[..., str] = lead_sentence, **settings: object
) -> dict[str, int]:
    """Write the articles with their summaries; return the counts of articles, calls and failures."""
    articles, summaries = read_tables(spark, root, "news_articles", "article_summaries")
    rows, counts = backfill_summaries(articles, summaries, model, os.path.join(out_dir, "summary_calls"), **settings)
    path = os.path.join(out_dir, "articles_with_summaries")
    write_table(rows, path)
    return counts | {"articles": spark.read.parquet(path).count()}


def backfill_summaries_tables(spark: SparkSession, root: str) -> DataFrame:
    """The job in a new folder, with first sentences as summaries."""
    out = run_folder(spark, "backfill_summaries")
    run_backfill_summaries(spark, root, out)
    return spark.read.parquet(os.path.join(out, "articles_with_summaries"))


def chunk_articles_with_model(
    articles: DataFrame, model: Callable[..., str], out_dir: str, more: Sequence[str] = (), **settings: object
) -> dict[str, int]:
    """Write the articles with the chunks that the model gives them, as JSON records; return the counts of calls and failures."""
    chunks, counts = model_chunks(articles, model, os.path.join(out_dir, "chunk_calls"), more, **settings)
    write_article_records(nest_chunks(articles.drop(*more), chunks), os.path.join(out_dir, "articles_with_chunks"))
    return counts


def cluster_article_chunks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Embed, cluster and class the chunks of the JSON records in out_dir; no model is called.

    Writes chunk_vectors, chunk_clusters (chunk_id, cluster) and cluster_members, and
    returns chunk_id, article_id, pos, texto, cluster, n_articles, importancia.
    Clusters are numbered by their first member in order of article_id, pos; -1 is noise.
    """
    path = lambda name: os.path.join(out_dir, name)
    chunks = explode_chunks(read_article_records(spark, path("articles_with_chunks")))
    chunks = chunks.select("chunk_id", F.col("article_key").cast("bigint").alias("article_id"), "pos", "texto")
    write_table(hashed_embedding(chunks, ["chunk_id", "article_id"], "texto"), path("chunk_vectors"))
    found, _ = cluster_vectors(spark.read.parquet(path("chunk_vectors")), "chunk_id")
    placed = chunks.select("chunk_id", "article_id", "pos").join(found.withColumnRenamed("id", "chunk_id"), "chunk_id")
    firsts = placed.filter(F.col("cluster") != L.NOISE).groupBy("cluster").agg(F.min(F.struct("article_id", "pos")).alias("first"))
    numbers = number_rows(firsts, ["first"], "number", start=0).select("cluster", "number")
    named = placed.join(numbers, "cluster", "left").select("chunk_id", F.coalesce("number", F.lit(L.NOISE)).cast("int").alias("cluster"))
    write_table(named, path("chunk_clusters"))
    rows = chunks.join(spark.read.parquet(path("chunk_clusters")), "chunk_id")
    labels = rows.select("chunk_id", "article_id", "pos", "cluster", F.lit(True).alias("valid"))
    write_table(cluster_members_long(labels, chunks), path("cluster_members"))
    classes = L.cluster_importance(labels).withColumnRenamed("cluster_id", "cluster")
    return rows.join(F.broadcast(classes) if classes.count() <= 100_000 else classes, "cluster").select(
        "chunk_id", "article_id", "pos", "texto", "cluster", "n_articles", "importancia"
    )


def landed_reply(article_id: int, title: str, text: str, reply: str | None, **settings: object) -> str:
    """A chunking model that repeats a landed reply; fails if there is none."""
    if reply is None:
        raise ValueError("no reply has landed")
    return reply


def model_chunk_run_tables(spark: SparkSession, root: str) -> DataFrame:
    """The whole chunk job in a new folder, with the latest landed replies in place of a model."""
    articles, replies = read_tables(spark, root, "news_articles", "chunk_replies")
    out = run_folder(spark, "model_chunk_run")
    latest = latest_replies(replies).select("article_id", F.col("raw").alias("reply"))
    wanted = articles.select(F.col("article_id").cast("bigint"), "title", "link", "date", "text", "category")
    chunk_articles_with_model(wanted.join(latest, "article_id", "left"), landed_reply, out, ["reply"])
    return cluster_article_chunks(spark, out)
