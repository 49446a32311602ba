"""Jobs over the landed tables, one function of (spark, root) per result.

Each function reads only the tables it needs and returns a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.operators import labels as L
from noticiero.operators import summaries as S
from noticiero.operators import text as T
from noticiero.operators import vectors as V
from noticiero.session import cut_lineage
from noticiero.sources.pages import extract_page_articles
from noticiero.sources.rss import ingest_rss_feed_items
from noticiero.sources.section_feed import ingest_section_responses
from noticiero.sources.tables import read_table, read_tables


# --- ingest -----------------------------------------------------------------


def ingest_rss_feed_items_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingest_rss_feed_items(read_table(spark, root, "feed_items"))


def ingest_section_responses_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingest_section_responses(read_table(spark, root, "section_responses")).drop("fetched_ts")


def extract_page_articles_tables(spark: SparkSession, root: str) -> DataFrame:
    return extract_page_articles(read_table(spark, root, "article_pages"))


def export_articles_json_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.records import article_records

    return article_records(read_table(spark, root, "news_articles"))


# --- cluster labels ---------------------------------------------------------


def current_labels(spark: SparkSession, root: str, with_run: bool = False) -> DataFrame:
    return L.current_cluster_labels(read_table(spark, root, "chunk_clusters"), with_run)


def current_cluster_labels_tables(spark: SparkSession, root: str) -> DataFrame:
    return current_labels(spark, root, with_run=True).select("chunk_id", "cluster", "run_id", "valid")


def parse_chunk_ids_tables(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_chunk_ids(read_table(spark, root, "chunk_clusters"))


def cluster_count_tables(spark: SparkSession, root: str) -> DataFrame:
    return L.cluster_count(current_labels(spark, root))


def cluster_importance_tables(spark: SparkSession, root: str) -> DataFrame:
    return L.cluster_importance(current_labels(spark, root))


def cluster_members_by_article_tables(spark: SparkSession, root: str) -> DataFrame:
    return L.cluster_members_by_article(current_labels(spark, root))


def top_clusters_by_size_tables(spark: SparkSession, root: str) -> DataFrame:
    return L.top_clusters_by_size(current_labels(spark, root), n=2)


# --- vectors ----------------------------------------------------------------


def current_vectors(spark: SparkSession, root: str) -> DataFrame:
    return V.current_chunk_vectors(read_table(spark, root, "chunk_vectors"))


def current_chunk_vectors_tables(spark: SparkSession, root: str) -> DataFrame:
    return current_vectors(spark, root)


def vector_width_audit_tables(spark: SparkSession, root: str) -> DataFrame:
    return V.vector_width_audit(read_table(spark, root, "chunk_vectors"))


def l2_normalize_vectors_tables(spark: SparkSession, root: str) -> DataFrame:
    return V.l2_normalize_vectors(current_vectors(spark, root))


def append_vector_index_tables(spark: SparkSession, root: str) -> DataFrame:
    return V.append_vector_index(read_table(spark, root, "chunk_vectors"))


def chunk_article_meta_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.meta import chunk_article_meta

    cv, na = read_tables(spark, root, "chunk_vectors", "news_articles")
    return chunk_article_meta(cv, na)


# --- text -------------------------------------------------------------------


def split_sentences_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.split_sentences(read_table(spark, root, "news_articles"))


def tokenize_articles_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.tokenize_articles(read_table(spark, root, "news_articles"))


def chunk_articles_sentences_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.chunk_articles_sentences(read_table(spark, root, "news_articles"))


def parse_chunk_replies_tables(spark: SparkSession, root: str) -> DataFrame:
    return T.parse_chunk_replies(read_table(spark, root, "chunk_replies"))


def unify_fragments_tables(spark: SparkSession, root: str) -> DataFrame:
    cc, na = read_tables(spark, root, "chunk_clusters", "news_articles")
    return T.unify_fragments(L.current_cluster_labels(cc, with_run=False), T.chunk_articles_sentences(na))


def summarize_articles_tables(spark: SparkSession, root: str) -> DataFrame:
    return S.summarize_articles(read_table(spark, root, "news_articles"))


def attach_summaries_tables(spark: SparkSession, root: str) -> DataFrame:
    na, su = read_tables(spark, root, "news_articles", "article_summaries")
    return S.attach_summaries(na, su)


def summary_failures_tables(spark: SparkSession, root: str) -> DataFrame:
    return S.summary_failures(read_table(spark, root, "article_summaries"))


# --- store ------------------------------------------------------------------


def constraint_audit_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.audit import constraint_audit

    na, su = read_tables(spark, root, "news_articles", "article_summaries")
    return constraint_audit(na.withColumnRenamed("article_id", "id"), su)



# --- search, PCA, metrics ---------------------------------------------------


def knn_exact_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.search import knn_exact

    return knn_exact(current_vectors(spark, root), k=5)


def knn_approx_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.inverted_file import knn_approx

    return knn_approx(current_vectors(spark, root), k=5)


def search_vector_index_tables(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest index entries of each row of the embeddings table."""
    from noticiero.operators.search import search_vectors

    vectors, queries = read_tables(spark, root, "chunk_vectors", "embeddings")
    index = cut_lineage(V.append_vector_index(vectors))
    return search_vectors(index, queries.withColumnRenamed("vec_id", "query_id"))


def normalized_vectors(spark: SparkSession, root: str) -> DataFrame:
    return V.l2_normalize_vectors(current_vectors(spark, root))


def similar_pairs_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.search import similar_pairs

    return similar_pairs(normalized_vectors(spark, root), threshold=0.85)


def similar_pairs_lsh_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.search import similar_pairs_lsh

    return similar_pairs_lsh(normalized_vectors(spark, root), threshold=0.85)


def pca3_projection_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.pca import pca_projection

    return pca_projection(current_vectors(spark, root), k=3)


def pca3_explained_variance_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.operators.pca import explained_variance

    return explained_variance(current_vectors(spark, root), k=3)


def plot_rows(
    points: DataFrame, labels: DataFrame | None, articles: DataFrame, id_col: str, article_col: str, comps=None
) -> DataFrame:
    """x, y (first two centred components), cluster, id, title, link; unknown articles left out.

    Every point counts toward the projection; only the output drops points whose
    article is unknown.  labels is (chunk_id, cluster) keyed by the point id.
    comps reuses components already fitted on the same points (their first two
    are the two-component fit, with the same sign rule).
    """
    from noticiero.operators.meta import article_meta
    from noticiero.operators.pca import Components, pca_projection, project

    pts = points.select(
        F.col(id_col).cast("string").alias("_pid"), F.col(article_col).cast("bigint").alias("_aid"), "embedding"
    )
    if comps is None:
        xy = pca_projection(pts, k=2, id_col="_pid").withColumnRenamed("pc1", "x").withColumnRenamed("pc2", "y")
    else:
        two = Components(comps.mean, comps.loadings[:, :2], comps.ratios[:2], comps.points)
        xy = project(pts, two, "_pid", ["x", "y"])
    rows = xy.join(pts.select("_pid", "_aid"), "_pid")
    if labels is not None:
        rows = rows.join(labels.select(F.col("chunk_id").cast("string").alias("_pid"), "cluster"), "_pid", "left")
    else:
        rows = rows.withColumn("cluster", F.lit(None).cast("int"))
    meta = article_meta(articles).withColumnRenamed("article_id", "_aid")
    return rows.join(meta, "_aid", "inner").select(
        "x", "y", F.col("cluster").cast("int"), F.col("_pid").alias("id"), "title", "link"
    )


def plot_rows_2d_tables(spark: SparkSession, root: str) -> DataFrame:
    na = read_table(spark, root, "news_articles")
    return plot_rows(current_vectors(spark, root), current_labels(spark, root), na, "chunk_id", "article_id")


def labelled_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Normalized current vectors that have a current label: id, embedding, label."""
    lab = current_labels(spark, root).select(F.col("chunk_id").alias("id"), F.col("cluster").alias("label"))
    return normalized_vectors(spark, root).withColumnRenamed("chunk_id", "id").join(lab, "id")


def cluster_metrics_of(points: DataFrame) -> DataFrame:
    """points, n_clusters, silhouette, calinski_harabasz, davies_bouldin for (id, embedding, label)."""
    from noticiero.operators.metrics import calinski_harabasz, davies_bouldin, silhouette

    pts = cut_lineage(points)
    head = pts.agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.count_distinct(F.when(F.col("label") != -1, F.col("label"))).cast("bigint").alias("n_clusters"),
    ).first()
    spark = points.sparkSession
    if head["n_clusters"] < 2:
        return spark.createDataFrame(
            [(head["points"], head["n_clusters"], None, None, None)],
            "points bigint, n_clusters bigint, silhouette double, calinski_harabasz double, davies_bouldin double",
        )
    # each score is a one-row aggregate; evaluate them one at a time so every
    # pairwise job runs on its own and only three numbers reach the driver
    sil = silhouette(pts).first()["silhouette"]
    ch = calinski_harabasz(pts).first()["calinski_harabasz"]
    db = davies_bouldin(pts).first()["davies_bouldin"]
    return spark.createDataFrame(
        [(head["points"], head["n_clusters"], sil, ch, db)],
        "points bigint, n_clusters bigint, silhouette double, calinski_harabasz double, davies_bouldin double",
    )


def cluster_metrics_tables(spark: SparkSession, root: str) -> DataFrame:
    return cluster_metrics_of(labelled_normalized(spark, root))


def silhouette_sampled_tables(spark: SparkSession, root: str, size: int = 10000, seed: int = 42) -> DataFrame:
    from noticiero.operators.metrics import seeded_sample, silhouette

    pts = cut_lineage(labelled_normalized(spark, root))
    head = pts.agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(F.when(F.col("label") != -1, F.col("label"))).alias("n_clusters"),
    ).first()
    sample = cut_lineage(seeded_sample(pts, size, seed))
    n_sample = sample.count()
    if head["n_clusters"] < 2:
        value = F.lit(None).cast("double")
        base = spark.range(1).select(value.alias("silhouette"))
    else:
        base = silhouette(pts, sample)
    return base.select(
        F.lit(head["points"]).cast("bigint").alias("points"),
        F.lit(n_sample).cast("bigint").alias("sample_points"),
        F.col("silhouette").cast("double"),
    )


# --- hashed embeddings and text search --------------------------------------


def summary_vectors(articles: DataFrame, summaries: DataFrame) -> DataFrame:
    """article_id, embedding: hashed 256-wide vector of each article's latest summary."""
    from noticiero.functions.hashing import hashed_embedding

    latest = S.latest_summaries(summaries).select("article_id", "summary")
    texts = articles.select(F.col("article_id").cast("bigint")).join(latest, "article_id", "left").select(
        "article_id", F.coalesce(F.col("summary"), F.lit("")).alias("summary")
    )
    return hashed_embedding(texts, ["article_id"], "summary")


def vectorize_summaries_tables(spark: SparkSession, root: str) -> DataFrame:
    na, su = read_tables(spark, root, "news_articles", "article_summaries")
    return summary_vectors(na, su)


def vectorize_chunks_tables(spark: SparkSession, root: str) -> DataFrame:
    from noticiero.functions.hashing import hashed_embedding

    chunks = T.chunk_articles_sentences(read_table(spark, root, "news_articles"))
    return hashed_embedding(chunks, ["chunk_id", "article_id"], "texto")


def search_articles(articles: DataFrame, summaries: DataFrame, query: str, k: int = 10) -> DataFrame:
    """rank, article_id, title, link, d2 of the k summary vectors nearest to the query text."""
    from noticiero.functions.hashing import hashed_embedding_of_literal
    from noticiero.operators.meta import article_meta
    from noticiero.operators.search import nearest_to_vector

    vecs = summary_vectors(articles, summaries)
    qvec = hashed_embedding_of_literal(articles.sparkSession, query)
    top = nearest_to_vector(vecs, qvec, k, "article_id")
    meta = articles.select(F.col("article_id").cast("bigint"), "title", "link")
    return top.join(meta, "article_id", "left").select("rank", "article_id", "title", "link", "d2").orderBy("rank")


# Default free-text query of the search job.
DEFAULT_SEARCH_QUERY = "economía inflación gobierno"


def search_articles_by_text_tables(spark: SparkSession, root: str, query: str = DEFAULT_SEARCH_QUERY) -> DataFrame:
    na, su = read_tables(spark, root, "news_articles", "article_summaries")
    return search_articles(na, su, query, k=10)
