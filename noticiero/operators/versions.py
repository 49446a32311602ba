"""One current article per link from repeated scraping runs.

The state of a link says how many versions it has had, how often the text changed,
and what its first and last versions were.  States of consecutive runs can be merged: a change
between them is seen from the last text of one and the first text of the other.
So a new run is merged into a written catalogue without reading earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticiero.operators.sizing import broadcast_if_small

ORDER = ["scrape_id", "seq", "article_id"]
_PAYLOAD = ["title", "date", "category", "text"]


def _joined(parts: DataFrame, keys: list[str], order: str) -> DataFrame:
    """States of consecutive parts of each key merged into one."""
    before = F.lag("last.text_hash").over(Window.partitionBy(*keys).orderBy(order))
    changed = (before != F.col("first.text_hash")).cast("bigint")
    return (
        parts.withColumn("_changed", F.coalesce(changed, F.lit(0).cast("bigint")))
        .groupBy(*keys)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum(F.col("text_changes") + F.col("_changed")).alias("text_changes"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def version_state(articles: DataFrame) -> DataFrame:
    """link, versions, text_changes, first, last: the state of each link after all versions in `articles`.

    Versions are ordered by scrape_id, seq, article_id.  They are compared
    within each run first and the runs with each other after that, by hashes of
    their texts, so a link that every run repeats has one short row per run to sort.
    """
    place = F.struct(*ORDER, F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_hash"))
    one = F.lit(1).cast("bigint")
    rows = articles.select("link", "scrape_id", one.alias("versions"), (one - 1).alias("text_changes"), place.alias("first"), place.alias("last"))
    return _joined(_joined(rows, ["link", "scrape_id"], "first"), ["link"], "first")


def _with_articles(states: DataFrame, articles: DataFrame) -> DataFrame:
    """states with the columns of each link's last version, found by its place in the order."""
    place = F.struct(*ORDER)
    last = states.withColumn("_at", F.struct(*(F.col(f"last.{c}").alias(c) for c in ORDER)))
    payload = articles.select("link", place.alias("_at"), *_PAYLOAD).dropDuplicates(["link", "_at"])
    return last.join(payload, ["link", "_at"]).drop("_at")


def link_catalogue(articles: DataFrame) -> DataFrame:
    """The catalogue of all runs in `articles`: their states with the last version's columns."""
    known = articles.filter("link IS NOT NULL")
    return _with_articles(version_state(known), known)


def merge_into(catalogue: DataFrame, articles: DataFrame) -> DataFrame:
    """The catalogue after further runs.

    Versions that are not later than their link's last one have been merged before
    and change nothing, so a run may be merged again.
    """
    places = catalogue.select("link", F.struct(*(F.col(f"last.{c}").alias(c) for c in ORDER)).alias("_last"))
    known = articles.filter("link IS NOT NULL").join(places, "link", "left")
    fresh = known.filter(F.col("_last").isNull() | (F.struct(*ORDER) > F.col("_last"))).drop("_last")
    new = link_catalogue(fresh)
    links = broadcast_if_small(new.select("link", F.col("first").alias("_next"), "versions", "text_changes"), 1_000_000)
    same = catalogue.join(links.select("link"), "link", "left_anti")
    old = catalogue.select("link", F.struct("versions", "text_changes", "first", "last").alias("_old"))
    changed = (F.col("_old.last.text_hash") != F.col("first.text_hash")).cast("bigint")
    both = new.join(old, "link", "left").select(
        "link",
        (F.col("versions") + F.coalesce("_old.versions", F.lit(0))).alias("versions"),
        (F.col("text_changes") + F.coalesce(F.col("_old.text_changes") + changed, F.lit(0))).alias("text_changes"),
        F.coalesce("_old.first", "first").alias("first"),
        "last",
        *_PAYLOAD,
    )
    return same.unionByName(both)


def catalogue_rows(catalogue: DataFrame) -> DataFrame:
    """link, article_id, first_article_id, versions, text_changes and the last version's columns."""
    return catalogue.select(
        "link",
        F.col("last.article_id").alias("article_id"),
        F.col("first.article_id").alias("first_article_id"),
        "versions",
        "text_changes",
        *_PAYLOAD,
    )
