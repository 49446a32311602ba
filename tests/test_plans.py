"""Physical plans: scans read only the needed columns and take the pushed filters."""

from __future__ import annotations

import contextlib
import io
import re

from noticiero.plans import catalog


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_label_counts_do_not_read_run_ids(spark, data_dir):
    plan = formatted_plan(catalog.cluster_count_tables(spark, str(data_dir / "sf0.01")))
    schemas = read_schemas(plan)
    assert schemas and all("run_id" not in s for s in schemas)


def test_rss_ingest_prunes_descriptions(spark, data_dir):
    plan = formatted_plan(catalog.ingest_rss_feed_items_tables(spark, str(data_dir / "sf0.01")))
    schemas = read_schemas(plan)
    assert schemas and all("description" not in s and "landed_ts" not in s for s in schemas)


def test_page_filters_reach_the_scan(spark, data_dir):
    plan = formatted_plan(catalog.extract_page_articles_tables(spark, str(data_dir / "sf0.01")))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("http_status" in p and "html" in p for p in pushed)
