"""Catalogue and store: merged run by run, replaced in one step, constraints kept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from noticiero.operators.versions import catalogue_rows, link_catalogue
from noticiero.plans import store
from noticiero.plans.scrape_runs import merge_scrape_runs
from noticiero.sources.releases import publish, release_table
from noticiero.sources.tables import read_tables


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_runs_merged_one_by_one_equal_all_at_once(spark, scratch):
    # made-up versions: texts that change, come back and repeat
    rows = [
        (100 * run + i, run, i, f"l{(run * i) % 5}", f"t{run}", "d", "c", "xyz"[(run * i * i) % 3])
        for run in range(1, 6) for i in range(9) if (run + i) % 4
    ]
    articles = spark.createDataFrame(rows, "article_id long, scrape_id long, seq int, link string, title string, date string, category string, text string")
    at_once = _set(catalogue_rows(link_catalogue(articles)))
    for run in (1, 2, 3, 4, 5, 5):
        merged = merge_scrape_runs(spark, str(scratch / "runs"), articles.filter(F.col("scrape_id") == run))
    assert _set(merged) == at_once
    by_link: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_link.setdefault(r[3], []).append(r)
    want = {
        (k, v[-1][0], v[0][0], len(v), sum(a[7] != b[7] for a, b in zip(v, v[1:], strict=False)), *v[-1][4:8]) for k, v in by_link.items()
    }
    assert at_once == want


def test_a_stopped_release_keeps_the_old_tables(spark, scratch):
    path = str(scratch / "store")
    assert release_table(spark, path, "a") is None
    publish(spark, path, {"a": spark.range(3), "b": spark.range(2)})

    def stop(tables):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish(spark, path, {"a": spark.range(9), "b": spark.range(9)}, stop)
    assert release_table(spark, path, "a").count() == 3 and release_table(spark, path, "b").count() == 2


def test_store_holds_each_article_once_and_keeps_its_constraints(spark, data_dir, scratch):
    path = str(scratch / "store")
    articles, summaries = read_tables(spark, str(data_dir / "odd"), "news_articles", "article_summaries")
    counts = store.load_article_store(spark, path, articles, summaries)
    tables = {name: store.store_table(spark, path, name) for name in ("articles", "summaries", "vectors_meta", "clusters")}
    assert store.store_violations(tables).filter("violations > 0").isEmpty()
    assert {t.count() for t in tables.values()} == {articles.count()} == {counts["articles"]}
    first = _set(store.stored_articles(spark, path).select("id", "title", "summary", "vector_index"))
    ids = sorted(r["article_id"] for r in articles.select("article_id").collect())
    assert {(r[0], r[3]) for r in first} == {(k, i) for i, k in enumerate(ids)}
    doubled = articles.unionByName(articles.limit(1))
    with pytest.raises(store.StoreConstraintError, match="articles: id unique"):
        store.load_article_store(spark, path, doubled, summaries)
    assert _set(store.stored_articles(spark, path).select("id", "title", "summary", "vector_index")) == first
