"""Stage runners write their outputs and report counts consistent with the queries."""

from __future__ import annotations

import json

from noticiero.plans import catalog, stages
from noticiero.sources.tables import read_table


def test_stage_runners(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    out = str(scratch / "out")
    counts = stages.run_ingest(spark, root, out)
    assert counts["rss_entries"] == catalog.ingest_rss_feed_items_tables(spark, root).count()
    fi = read_table(spark, root, "feed_items").dropDuplicates(["poll_id", "item_pos"])
    assert counts["rss_entries"] + counts["rss_quarantine"] == fi.count()
    n = stages.run_export_articles(spark, root, out)
    assert n == read_table(spark, root, "news_articles").count()
    line = spark.read.text(f"{out}/articles_json").first()["value"]
    assert list(json.loads(line)) == ["id", "title", "link", "date", "text", "category"]
    att = stages.run_attach_summaries(spark, root, out)
    assert att["articles"] == n and att["failed"] >= 0 and att["orphan_summaries"] >= 0
    audit = stages.run_constraint_audit(spark, root, out)
    assert len(audit) == 7
    assert stages.run_merge_near_duplicates(spark, root, out) > 0
    missing = stages.points_without_article(read_table(spark, root, "chunk_vectors"), read_table(spark, root, "news_articles"))
    plotted = catalog.plot_rows_2d_tables(spark, root).count()
    current = catalog.current_chunk_vectors_tables(spark, root).count()
    assert plotted + missing.select("chunk_id").distinct().count() == current
