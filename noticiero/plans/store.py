"""The store of articles: its five tables, and loads that fill four of them together.

articles(id key; title, text not null), summaries(article_id key -> articles.id;
summary not null), vectors_meta(article_id key -> articles.id; vector_index not
null), clusters(article_id key -> articles.id; cluster_label not null),
settings(key key; value not null).  Each table is a Parquet folder under the
store path; keys and references are checked by the constraint audit.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noticiero.operators.sequence import number_rows
from noticiero.operators.summaries import attach_summaries, orphan_summaries
from noticiero.plans.clustering import cluster_vectors
from noticiero.session import checkpoint_dir, cut_lineage
from noticiero.sources.releases import publish, release_table
from noticiero.sources.sinks import path_exists
from noticiero.sources.tables import read_tables

# (table, columns with Spark types, key column, columns declared not null, referenced key)
STORE_TABLES = [
    ("articles", [("id", "bigint"), ("title", "string"), ("text", "string")], "id", ["id", "title", "text"], None),
    ("summaries", [("article_id", "bigint"), ("summary", "string")], "article_id", ["article_id", "summary"], "articles.id"),
    (
        "vectors_meta",
        [("article_id", "bigint"), ("vector_index", "bigint")],
        "article_id",
        ["article_id", "vector_index"],
        "articles.id",
    ),
    (
        "clusters",
        [("article_id", "bigint"), ("cluster_label", "int")],
        "article_id",
        ["article_id", "cluster_label"],
        "articles.id",
    ),
    ("settings", [("key", "string"), ("value", "string")], "key", ["key", "value"], None),
]

DESCRIPTION_SCHEMA = (
    "table_name string, column_names array<string>, primary_key string, not_null array<string>, refers_to string"
)


def table_schema(columns: list[tuple[str, str]], not_null: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T._parse_datatype_string(t), nullable=c not in not_null) for c, t in columns]
    )


def init_store_tables(spark: SparkSession, store_path: str) -> DataFrame:
    """Create each missing table as an empty Parquet folder; describe all five from storage."""
    rows = []
    for name, columns, key, not_null, refers in STORE_TABLES:
        path = os.path.join(store_path, name)
        if not path_exists(spark, path):
            spark.createDataFrame([], table_schema(columns, not_null)).write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path).columns
        rows.append((name, stored, key, [c for c in stored if c in not_null], refers))
    return spark.createDataFrame(rows, DESCRIPTION_SCHEMA)


def store_folder(spark: SparkSession) -> str:
    """The store location: setting noticiero.store.dir, else a folder in the shared checkpoint dir."""
    conf = spark.conf.get("noticiero.store.dir", None)
    return conf or os.path.join(checkpoint_dir(spark), "store")


def init_store_tables_tables(spark: SparkSession, root: str) -> DataFrame:
    read_tables(spark, root, "news_articles", "article_summaries")
    return init_store_tables(spark, store_folder(spark))


class StoreConstraintError(ValueError):
    """A load would break constraints of the store; its message names them."""


def store_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, constraint, violations: every declared constraint of the given store tables."""

    def counted(rows: DataFrame, table: str, constraint: str) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint"), "violations")

    checks = []
    for name, _, key, not_null, refers in STORE_TABLES:
        if name not in tables:
            continue
        table = tables[name]
        checks.append(counted(table.groupBy(key).count().filter("count > 1"), name, f"{key} unique"))
        checks += [counted(table.filter(F.col(c).isNull()), name, f"{c} not null") for c in not_null]
        if refers:
            other, column = refers.split(".")
            known = tables[other].select(F.col(column).alias(key))
            checks.append(counted(table.join(known, key, "left_anti"), name, f"{key} in {refers}"))
    return reduce(DataFrame.unionByName, checks)


def _keep_constraints(tables: dict[str, DataFrame]) -> None:
    broken = store_violations(tables).filter("violations > 0").collect()
    if broken:
        raise StoreConstraintError("; ".join(f"{r['table_name']}: {r['constraint']} ({r['violations']} rows)" for r in broken))


def store_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the store as last loaded, or as created."""
    loaded = release_table(spark, store, name)
    return spark.read.parquet(os.path.join(store, name)) if loaded is None else loaded


def load_article_store(spark: SparkSession, store: str, articles: DataFrame, summaries: DataFrame) -> dict[str, int]:
    """Replace articles, summaries, vectors_meta and clusters by what the landed tables hold now.

    Each article gets its latest summary ('' if there is none), the position of its
    summary vector in an index filled by ascending id, and its cluster (-1 for
    noise).  Returns the articles loaded and the summaries of unknown articles,
    which are not loaded.  Raises StoreConstraintError, and keeps the old
    tables, if a constraint does not hold.
    """
    from noticiero.plans.catalog import summary_vectors

    init_store_tables(spark, store)
    ids = articles.select(F.col("article_id").cast("bigint"))
    vectors = cut_lineage(summary_vectors(articles, summaries))
    labels, _ = cluster_vectors(vectors, "article_id")
    loaded = publish(
        spark,
        store,
        {
            "articles": articles.select(F.col("article_id").cast("bigint").alias("id"), "title", "text"),
            "summaries": attach_summaries(articles, summaries).select("article_id", "summary"),
            "vectors_meta": number_rows(ids, ["article_id"], "vector_index", start=0),
            "clusters": labels.select(F.col("id").cast("bigint").alias("article_id"), F.col("cluster").alias("cluster_label")),
        },
        _keep_constraints,
    )
    return {"articles": loaded["articles"].count(), "orphan_summaries": orphan_summaries(articles, summaries).count()}


def stored_articles(spark: SparkSession, store: str) -> DataFrame:
    """id, title, text, summary, vector_index, cluster_label: the loaded tables joined on the article's id."""
    rows = store_table(spark, store, "articles")
    for name in ("summaries", "vectors_meta", "clusters"):
        rows = rows.join(store_table(spark, store, name).withColumnRenamed("article_id", "id"), "id")
    return rows.select("id", "title", "text", "summary", F.col("vector_index").cast("bigint"), F.col("cluster_label").cast("int"))


def load_article_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """A new store filled from the landed tables."""
    store = os.path.join(checkpoint_dir(spark), "stores", uuid.uuid4().hex)
    load_article_store(spark, store, *read_tables(spark, root, "news_articles", "article_summaries"))
    return stored_articles(spark, store)
