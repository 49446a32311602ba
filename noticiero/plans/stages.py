"""Stage runners that write a job's output and its side reports under an output folder.

Each runner checks its inputs before any work (a missing table stops it with
a message naming the table), writes its tables with overwrite (replacing the
earlier output of the stage) and returns the counts it reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.operators.audit import constraint_audit
from noticiero.operators.meta import chunks_without_article
from noticiero.operators.records import article_records
from noticiero.operators.summaries import attach_summaries, orphan_summaries
from noticiero.operators.vectors import current_chunk_vectors
from noticiero.plans.rewrite import merge_near_duplicates
from noticiero.sources.rss import ingest_rss_feed_items, rss_quarantine
from noticiero.sources.section_feed import ingest_section_responses, section_quarantine
from noticiero.sources.sinks import write_json_lines, write_table
from noticiero.sources.tables import read_tables


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def run_ingest(spark: SparkSession, root: str, out_dir: str = "data") -> dict[str, int]:
    """Write RSS and section-feed entries and their quarantines (with reasons)."""
    fi, sr = read_tables(spark, root, "feed_items", "section_responses")
    outputs = {
        "rss_entries": ingest_rss_feed_items(fi),
        "rss_quarantine": rss_quarantine(fi),
        "section_entries": ingest_section_responses(sr),
        "section_quarantine": section_quarantine(sr),
    }
    counts = {}
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        write_table(df, path)
        counts[name] = _count(spark, path)
    return counts


def run_export_articles(spark: SparkSession, root: str, out_dir: str = "data") -> int:
    """Write every article as one UTF-8 JSON record per line; return the records written."""
    (na,) = read_tables(spark, root, "news_articles")
    path = os.path.join(out_dir, "articles_json")
    write_json_lines(article_records(na), path)
    return spark.read.text(path).count()


def run_attach_summaries(spark: SparkSession, root: str, out_dir: str = "data") -> dict[str, int]:
    """Write articles with their summary; count failed and orphan summaries."""
    na, su = read_tables(spark, root, "news_articles", "article_summaries")
    path = os.path.join(out_dir, "articles_with_summaries")
    write_table(attach_summaries(na, su), path)
    written = spark.read.parquet(path)
    return {
        "articles": written.count(),
        "failed": written.filter(F.col("failed")).count(),
        "orphan_summaries": orphan_summaries(na, su).count(),
    }


def run_constraint_audit(spark: SparkSession, root: str, out_dir: str = "data") -> dict[tuple[str, str], int]:
    """Write the audit table; return violations per (table, check)."""
    na, su = read_tables(spark, root, "news_articles", "article_summaries")
    path = os.path.join(out_dir, "constraint_audit")
    write_table(constraint_audit(na.withColumnRenamed("article_id", "id"), su), path)
    return {(r["table_name"], r["check_name"]): r["violations"] for r in spark.read.parquet(path).collect()}


def run_merge_near_duplicates(spark: SparkSession, root: str, out_dir: str = "data") -> int:
    """Write the merged articles (one per near-duplicate group); return the groups written."""
    (na,) = read_tables(spark, root, "news_articles")
    path = os.path.join(out_dir, "merged_articles")
    write_table(merge_near_duplicates(na), path)
    return _count(spark, path)


def points_without_article(chunk_vectors: DataFrame, articles: DataFrame) -> DataFrame:
    """Report of the plot: current points whose article is unknown (projected, not plotted)."""
    return chunks_without_article(current_chunk_vectors(chunk_vectors), articles)
