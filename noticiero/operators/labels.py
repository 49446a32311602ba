"""Cluster assignments: the current label per chunk and the reports built on it.

The current label of a chunk id is the assignment with the latest assigned_ts,
ties going to the larger cluster.  It is chosen with max(struct(...)), an
aggregation that combines partially on the map side, so a chunk id assigned in
many runs never lands on one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticiero.functions.ids import parse_chunk_id

NOISE = -1


def parse_chunk_ids(chunk_clusters: DataFrame) -> DataFrame:
    """One row per distinct chunk_id: valid, article_id, pos."""
    ids = chunk_clusters.select("chunk_id").distinct()
    p = parse_chunk_id(F.col("chunk_id"))
    return ids.select("chunk_id", p["valid"].alias("valid"), p["article_id"].alias("article_id"), p["pos"].alias("pos"))


def invalid_chunk_ids(parsed: DataFrame) -> DataFrame:
    """Audit output: chunk ids that do not parse."""
    return parsed.filter(~F.col("valid")).select("chunk_id")


def current_cluster_labels(chunk_clusters: DataFrame, with_run: bool = True) -> DataFrame:
    """chunk_id, cluster, run_id, valid, article_id, pos: one row per distinct chunk id.

    The latest assigned_ts wins, ties to the larger cluster.  With with_run
    False, run_id is left out of the aggregation (and so out of the scan) and
    comes back null.
    """
    fields = ["assigned_ts", "cluster"] + (["run_id"] if with_run else [])
    best = chunk_clusters.groupBy("chunk_id").agg(F.max(F.struct(*fields)).alias("w"))
    p = parse_chunk_id(F.col("chunk_id"))
    run_id = F.col("w.run_id") if with_run else F.lit(None)
    return best.select(
        "chunk_id",
        F.col("w.cluster").cast("int").alias("cluster"),
        run_id.cast("bigint").alias("run_id"),
        p["valid"].alias("valid"),
        p["article_id"].alias("article_id"),
        p["pos"].alias("pos"),
    )


def cluster_count(labels: DataFrame) -> DataFrame:
    """One row: n_clusters (noise excluded), noise_points, points, metrics_available."""
    agg = labels.agg(
        F.count_distinct(F.when(F.col("cluster") != NOISE, F.col("cluster"))).cast("bigint").alias("n_clusters"),
        F.count_if(F.col("cluster") == NOISE).cast("bigint").alias("noise_points"),
        F.count(F.lit(1)).cast("bigint").alias("points"),
    )
    return agg.withColumn("metrics_available", F.col("n_clusters") >= 2)


def importance_class(cluster: str, n_articles: str) -> F.Column:
    return (
        F.when(F.col(cluster) == NOISE, "ruido")
        .when(F.col(n_articles) >= 3, "alta")
        .when(F.col(n_articles) == 2, "media")
        .otherwise("baja")
    )


def cluster_importance(labels: DataFrame) -> DataFrame:
    """One row per label: distinct parent articles and the importance class."""
    per = labels.groupBy(F.col("cluster").alias("cluster_id")).agg(
        F.count_distinct(F.when(F.col("valid"), F.col("article_id"))).cast("bigint").alias("n_articles")
    )
    return per.select("cluster_id", "n_articles", importance_class("cluster_id", "n_articles").alias("importancia"))


def cluster_members_by_article(labels: DataFrame) -> DataFrame:
    """Per (cluster, article): the chunk ids ordered by pos, and the first pos.

    One group is the chunks of one article in one cluster, bounded by the length
    of that article, not by the corpus.
    """
    members = labels.filter(F.col("valid") & (F.col("cluster") != NOISE))
    grouped = members.groupBy(F.col("cluster").alias("cluster_id"), "article_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "chunk_id"))).alias("_m"),
        F.min("pos").alias("first_pos"),
    )
    return grouped.select(
        "cluster_id",
        "article_id",
        F.transform("_m", lambda x: x["chunk_id"]).alias("chunk_ids"),
        F.col("first_pos").cast("int"),
    )


def member_order_key() -> F.Column:
    """Members sort by parsed article id and pos; invalid ids last, in string order."""
    return F.struct(
        (~F.col("valid")).alias("invalid"),
        F.col("article_id"),
        F.col("pos"),
        F.col("chunk_id"),
    )


def cluster_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy(F.col("cluster").alias("cluster_id")).agg(F.count(F.lit(1)).cast("bigint").alias("size"))


def top_clusters_by_size(labels: DataFrame, n: int = 2) -> DataFrame:
    """The n largest non-noise clusters with their ordered member chunk ids.

    Sizes are counted first (partial aggregation); only the n chosen clusters
    (n rows, broadcast) have their members collected.
    """
    top = (
        cluster_sizes(labels)
        .filter(F.col("cluster_id") != NOISE)
        .orderBy(F.col("size").desc(), F.col("cluster_id").asc())
        .limit(n)
    )
    members = labels.join(F.broadcast(top.select(F.col("cluster_id").alias("cluster"))), "cluster", "left_semi")
    collected = members.groupBy(F.col("cluster").alias("cluster_id")).agg(
        F.array_sort(F.collect_list(member_order_key())).alias("_m")
    )
    return (
        collected.join(F.broadcast(top), "cluster_id")
        .select(
            F.col("cluster_id").cast("int"),
            "size",
            F.transform("_m", lambda x: x["chunk_id"]).alias("articulos_incluidos"),
        )
        .orderBy(F.col("size").desc(), F.col("cluster_id").asc())
    )
