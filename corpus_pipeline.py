"""Corpus preparation for language-model training, as a sequence of stages.

Each stage takes (spark, docs, sf_dir): the session, the documents that the
stage before kept, and the folder of the landed tables.  It returns the
documents for the next stage, which reads them back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.llm.contamination import contaminated_documents
from noticiero.llm.language_mixture import keep_known_languages
from noticiero.llm.mixing import mix_documents
from noticiero.llm.ngram_join import similar_documents
from noticiero.llm.pseudonyms import pseudonymize_documents, session_key
from noticiero.operators.sizing import broadcast_if_small
from noticiero.session import cut_lineage, ship_package_locally, write_checkpoint_table
from noticiero.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a recognised language go."""
    return keep_known_languages(docs)


def _numbered(docs: DataFrame) -> DataFrame:
    """row, doc: the documents under numbers of their own, as ids may be null or repeated."""
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The numbered documents but those in rows."""
    gone = broadcast_if_small(cut_lineage(rows.distinct()), 1_000_000)
    return numbered.join(gone, "row", "left_anti").select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the first document stays; documents without words stay."""
    numbered = _numbered(docs)
    groups = similar_documents(numbered.select("row", "doc.text"), doc_id="row")
    return _without(numbered, groups.filter("component_id < doc_id").select(F.col("doc_id").alias("row")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a test item of the benchmark go."""
    numbered = _numbered(docs)
    found = contaminated_documents(numbered.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, sf_dir, "benchmark"))
    return _without(numbered, found.select(F.col("doc_id").alias("row")))


def without_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by pseudonyms; n_chars follows the new text."""
    done = pseudonymize_documents(docs, session_key(spark), count=None)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks, with their shard."""
    return mix_documents(docs)


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("private_values", without_private_values),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared checkpoint folder."""
    ship_package_locally(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spark.read.parquet(write_checkpoint_table(stage(spark, docs, sf_dir)))
    return docs
