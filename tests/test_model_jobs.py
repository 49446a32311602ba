"""Jobs with a made-up model function: what is called, what is kept, what fails."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T
from noticiero.plans.model_jobs import backfill_summaries


def counting_model(folder: str, down: bool = False):
    """A made-up model that leaves one file per call and fails on texts with 'falla' while it is down."""

    def model(title, text, **settings):
        import uuid
        from pathlib import Path

        Path(folder, uuid.uuid4().hex).write_text(str(title))
        if down and "falla" in (text or ""):
            raise RuntimeError("model unavailable")
        return f"{title}:{settings['max_tokens']}"

    return model


def _calls(folder) -> Counter:
    return Counter(p.read_text() for p in folder.iterdir())


def test_only_failed_articles_are_asked_again(spark, scratch):
    articles = spark.createDataFrame(
        [(1, "a", "uno"), (2, "b", "una falla"), (3, "c", "tres"), (4, "d", None)], "article_id long, title string, text string"
    ).select("*", *(F.lit("").alias(c) for c in ("link", "date", "category")))
    summaries = spark.createDataFrame(
        [(1, 3, 1, "m", "ready", None), (2, 1, 1, "m", "", "down"), (3, 9, 1, "m", "unknown article", None)],
        "summary_id long, article_id long, created_ts long, model string, summary string, error string",
    )
    calls, ledger = scratch / "calls", str(scratch / "ledger")
    calls.mkdir()
    first, counts = backfill_summaries(articles, summaries, counting_model(str(calls), down=True), ledger, max_tokens=9)
    want = {1: ("a:9", "model"), 2: ("", "failed"), 3: ("ready", "landed"), 4: ("d:9", "model")}
    assert {r["article_id"]: (r["summary"], r["source"]) for r in first.collect()} == want
    assert counts == {"calls": 3, "failed": 1} and _calls(calls) == Counter("abd")
    second, counts = backfill_summaries(articles, summaries, counting_model(str(calls)), ledger, max_tokens=9)
    assert {r["article_id"]: (r["summary"], r["source"]) for r in second.collect()} == want | {2: ("b:9", "model")}
    assert counts == {"calls": 1, "failed": 0} and _calls(calls) == Counter("abbd")
    _, counts = backfill_summaries(articles, summaries, counting_model(str(calls)), ledger, max_tokens=10)
    assert counts["calls"] == 3  # another setting is another call
