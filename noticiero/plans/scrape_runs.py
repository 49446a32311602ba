"""The catalogue of all scraped articles, kept up to date run by run."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.operators.versions import catalogue_rows, link_catalogue, merge_into
from noticiero.session import checkpoint_dir
from noticiero.sources.releases import publish, release_table
from noticiero.sources.tables import read_table

CATALOGUE = "catalogue"


def merge_scrape_runs(spark: SparkSession, store: str, articles: DataFrame) -> DataFrame:
    """Merge the runs in `articles` into the catalogue kept in the folder `store`, and return its rows.

    The new catalogue replaces the old one in one step.  Runs must come in the order of their ids.
    """
    old = release_table(spark, store, CATALOGUE)
    new = link_catalogue(articles) if old is None else merge_into(old, articles)
    return catalogue_rows(publish(spark, store, {CATALOGUE: new})[CATALOGUE])


def merge_scrape_runs_tables(spark: SparkSession, root: str) -> DataFrame:
    """A new catalogue of the landed articles: all runs but the latest first, then the latest merged into it."""
    articles = read_table(spark, root, "news_articles")
    store = os.path.join(checkpoint_dir(spark), "stores", uuid.uuid4().hex)
    latest = F.lit(articles.agg(F.max("scrape_id")).first()[0]).cast("bigint")
    merge_scrape_runs(spark, store, articles.filter(F.col("scrape_id") < latest))
    return merge_scrape_runs(spark, store, articles.filter(F.col("scrape_id") >= latest))
