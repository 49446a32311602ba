"""Reports on stories: which outlets covered a cluster of chunks, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticiero.operators.labels import NOISE, current_cluster_labels
from noticiero.sources.tables import read_tables


def outlet(link: Column) -> Column:
    """The host of a link in lower case; '' if it has no scheme."""
    return F.lower(F.regexp_extract(link, r"(?s)^.*?://([^/?#:]*)", 1))


def published_at(date: Column) -> Column:
    """The instant of an RSS date (with numeric offset) or an ISO date in UTC; null for other texts."""
    rss = F.regexp_extract(date, r"^[A-Za-z]{3}, ([0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9:]{8} [+-][0-9]{4})\z", 1)
    return F.coalesce(
        F.try_to_timestamp(F.nullif(rss, F.lit("")), F.lit("dd MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(F.when(date.endswith("Z"), date), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def story_coverage(labels: DataFrame, articles: DataFrame) -> DataFrame:
    """cluster_id, outlet, articles, first_published, turn: one row per cluster and outlet.

    turn ranks the outlets of a cluster by their first article; equal times
    share a turn, outlets without a readable date have none.
    """
    members = labels.filter(F.col("valid") & (F.col("cluster") != NOISE))
    members = members.select(F.col("cluster").alias("cluster_id"), "article_id").distinct()
    dated = articles.select("article_id", outlet(F.col("link")).alias("outlet"), published_at(F.col("date")).alias("at"))
    per = members.join(dated, "article_id").groupBy("cluster_id", "outlet").agg(
        F.count(F.lit(1)).alias("articles"), F.min("at").alias("first_published")
    )
    # a cluster has as many rows here as outlets, however many articles it has
    turn = F.rank().over(Window.partitionBy("cluster_id").orderBy(F.col("first_published").asc_nulls_last()))
    return per.withColumn("turn", F.when(F.col("first_published").isNotNull(), turn))


def story_coverage_tables(spark: SparkSession, root: str) -> DataFrame:
    clusters, articles = read_tables(spark, root, "chunk_clusters", "news_articles")
    return story_coverage(current_cluster_labels(clusters, with_run=False), articles)
