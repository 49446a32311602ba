"""Approximate nearest neighbours with an inverted file.

Centroids learned from a bounded sample cut the space into lists.  Every vector
is stored once, in the list of its nearest centroid, and each list is a Parquet
partition.  A query compares itself exactly with the vectors of the few lists
nearest to it, so the number of copies of a query does not grow with the data.
How many lists are needed for the wanted recall is measured on a sample of
queries, whose true neighbours come from one scan of all vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noticiero.operators.blocks import block_count, cogroup_blocks, matrix, topk_kernel
from noticiero.operators.hot_keys import join_counted
from noticiero.session import cut_lineage, write_checkpoint_table

_FOUND = "query_id string, neighbor_id string, d2 double"
_HASHES = 1 << 30
_STRIPE = 1024  # vectors compared with all centroids at a time


class InvertedFile(NamedTuple):
    """Where the vectors are, and what a query needs to choose its lists."""

    path: str  # id, embedding, partitioned by list
    centroids: np.ndarray
    sizes: np.ndarray  # vectors in each list


def _hashed_sample(points: DataFrame, rows: int, total: int) -> DataFrame:
    """About `rows` of the points, the same ones on every run."""
    return points.filter(F.pmod(F.xxhash64("embedding"), F.lit(_HASHES)) < int(_HASHES * min(1.0, rows / max(1, total))))


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances up to a number of each vector's own, which changes no order."""
    return np.einsum("ij,ij->i", centroids, centroids) - 2 * vectors @ centroids.T


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    parts = [_distances(vectors[i : i + _STRIPE], centroids).argmin(axis=1) for i in range(0, len(vectors), _STRIPE)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def learn_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 11) -> np.ndarray:
    """k-means centroids of the sample; at most one for each of its vectors."""
    first = np.random.default_rng(seed).permutation(len(sample))[:lists]
    centroids = sample[first]
    for _ in range(rounds):
        own = _nearest(sample, centroids)
        order = np.argsort(own, kind="stable")
        used, starts, counts = np.unique(own[order], return_index=True, return_counts=True)
        centroids[used] = np.add.reduceat(sample[order], starts) / counts[:, None]
    return centroids


def write_inverted_file(
    points: DataFrame, list_rows: int = 512, most_lists: int = 16_384, sample_per_list: int = 32
) -> InvertedFile:
    """Index points (id, embedding) in lists of about `list_rows`.

    The driver holds the sample for the centroids: at most about `most_lists` *
    `sample_per_list` vectors, whatever the number of points.
    """
    total = points.count()
    lists = min(most_lists, -(-total // list_rows)) or 1
    sample = matrix(_hashed_sample(points, lists * sample_per_list, total).orderBy("id").toPandas()["embedding"])
    if not len(sample):
        sample = matrix(points.limit(1).toPandas()["embedding"])
    centroids = learn_centroids(sample, lists)

    @F.pandas_udf(T.IntegerType())
    def nearest_list(vectors: pd.Series) -> pd.Series:
        return pd.Series(_nearest(matrix(vectors), centroids) if len(vectors) else [], dtype="int32")

    placed = points.select("id", "embedding", nearest_list("embedding").alias("list"))
    path = write_checkpoint_table(placed.repartition("list"), "list")
    sizes = np.zeros(max(1, len(centroids)), np.int64)
    if total:
        for row in points.sparkSession.read.parquet(path).groupBy("list").count().collect():
            sizes[row["list"]] = row["count"]
    return InvertedFile(path, centroids, sizes)


def needed_probes(index: InvertedFile, queries: DataFrame, k: int, recall: float, sample: int = 512) -> int:
    """Lists that a query must read so that the mean share of true neighbours found is `recall`."""
    if len(index.centroids) < 2:
        return 1
    stored = queries.sparkSession.read.parquet(index.path)
    asked = cut_lineage(_hashed_sample(queries.select("id", "embedding"), sample, queries.count()))
    blocks = block_count(int(index.sizes.sum()))
    near = cogroup_blocks(asked, stored.select("id", "embedding"), "id", blocks, topk_kernel(k), _FOUND, query_blocks=1)
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("d2", "neighbor_id"))), 1, k).alias("x"))
    true = best.select("query_id", F.explode("x.neighbor_id").alias("id")).join(stored.select("id", "list"), "id")
    rows = true.join(asked.select(F.col("id").alias("query_id"), "embedding"), "query_id").select("embedding", "list").toPandas()
    if rows.empty:
        return len(index.centroids)
    far = _distances(matrix(rows["embedding"]), index.centroids)
    before = (far < far[np.arange(len(rows)), rows["list"]][:, None]).sum(axis=1)
    return int(np.sort(before)[min(len(rows), int(np.ceil(recall * len(rows)))) - 1]) + 1


def search_inverted_file(
    index: InvertedFile, queries: DataFrame, k: int, probes: int, query_rows: int = 16_384, entry_rows: int = 4096
) -> DataFrame:
    """query_id, top: up to k nearest entries (d2, neighbor_id) of each query (id, embedding), nearest first.

    A query reads its `probes` nearest lists, and more if these hold fewer than
    k entries.  Only the partitions of lists that some query reads are scanned.
    A list and its queries are cut into blocks of bounded size.
    """
    centroids, sizes = index.centroids, index.sizes

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def lists_to_read(vectors: pd.Series) -> pd.Series:
        chosen = []
        for i in range(0, len(vectors), _STRIPE):
            order = np.argsort(_distances(matrix(vectors[i : i + _STRIPE]), centroids), axis=1, kind="stable")
            enough = (np.cumsum(sizes[order], axis=1) < k).sum(axis=1) + 1
            chosen += [row[: max(probes, n)].astype("int32") for row, n in zip(order, enough, strict=True)]
        return pd.Series(chosen, dtype=object)

    spark = queries.sparkSession
    asked = cut_lineage(queries.select("id", "embedding", F.explode(lists_to_read("embedding")).alias("list")))
    # one row for each list at most
    counts = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}
    cuts = [(int(n), -(-c // query_rows), max(1, -(-int(sizes[n]) // entry_rows))) for n, c in counts.items()]
    cut = F.broadcast(spark.createDataFrame(cuts, "list int, _qn int, _cn int"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = spark.read.schema("id string, embedding array<double>, list int").parquet(index.path)
    entries = stored.filter(F.col("list").isin(list(counts))) if len(counts) < len(sizes) else stored
    asks = asked.join(cut, "list").withColumn("_q", own("_qn")).withColumn("_c", each("_cn"))
    held = entries.join(cut, "list").withColumn("_c", own("_cn")).withColumn("_q", each("_qn"))
    nearest = topk_kernel(k, apart=True)

    def compare(asks: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return nearest(asks, held, False)

    keys = ["list", "_q", "_c"]
    columns = [*keys, "id", "embedding"]
    found = asks.select(columns).groupBy(*keys).cogroup(held.select(columns).groupBy(*keys)).applyInPandas(compare, _FOUND)
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("d2", "neighbor_id"))), 1, k).alias("top"))


def knn_approx(
    points: DataFrame, k: int = 5, id_col: str = "chunk_id", vec_col: str = "embedding", recall: float = 0.95, list_rows: int = 512
) -> DataFrame:
    """query_id, rank, neighbor_id, d2, distance: near points of each point, by an inverted file.

    On average, `recall` of the k nearest are found; d2 is exact.  Ties go to
    the smaller id.  Every point gets k neighbours if there are that many.
    Equal vectors are searched once, and only the k + 1 smallest ids of each are
    indexed, because no point has use for more; so many copies cost little.
    """
    pts = cut_lineage(points.select(F.col(id_col).cast("string").alias("id"), F.col(vec_col).cast("array<double>").alias("embedding")))
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("id"))
    kept = cut_lineage(pts.withColumn("place", place).filter(F.col("place") <= k + 1))
    distinct = kept.filter("place = 1").select("id", "embedding")
    index = write_inverted_file(kept.select("id", "embedding"), list_rows)
    top = search_inverted_file(index, distinct, k + 1, needed_probes(index, distinct, k, recall))
    copies = pts.groupBy("embedding").agg(F.min("id").alias("query_id"), F.count(F.lit(1)).alias("copies"))
    answers = cut_lineage(top.join(copies, "query_id").select("embedding", "copies", "top"))
    others = F.slice(F.filter("top", lambda x: x["neighbor_id"] != F.col("id")), 1, k)
    ranked = join_counted(pts, answers, "embedding", "copies").select(F.col("id").alias("query_id"), F.posexplode(others).alias("_i", "_x"))
    return ranked.select(
        "query_id", (F.col("_i") + 1).cast("int").alias("rank"), "_x.neighbor_id", "_x.d2", F.sqrt("_x.d2").alias("distance")
    )
