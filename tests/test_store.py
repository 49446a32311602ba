"""Store tables: created once, never overwritten, described with keys and references."""

from __future__ import annotations

from noticiero.plans.store import init_store_tables
from noticiero.sources.tables import MissingInputError, read_tables

import pytest


def test_store_creation_is_idempotent_and_keeps_data(spark, scratch):
    store = str(scratch / "store")
    first = init_store_tables(spark, store).orderBy("table_name").collect()
    spark.createDataFrame([(1, "t", "x")], "id bigint, title string, text string").write.mode("append").parquet(
        f"{store}/articles"
    )
    second = init_store_tables(spark, store).orderBy("table_name").collect()
    assert first == second
    assert spark.read.parquet(f"{store}/articles").count() == 1
    desc = {r["table_name"]: r for r in second}
    assert list(desc["summaries"]["column_names"]) == ["article_id", "summary"]
    assert desc["summaries"]["refers_to"] == "articles.id"
    assert desc["settings"]["primary_key"] == "key" and desc["settings"]["refers_to"] is None
    assert list(desc["clusters"]["not_null"]) == ["article_id", "cluster_label"]


def test_missing_stage_input_fails_before_any_job(spark, scratch):
    with pytest.raises(MissingInputError, match="news_articles"):
        read_tables(spark, str(scratch), "news_articles")
