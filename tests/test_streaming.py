"""Streaming jobs on small made-up landed files, stopped and restarted between files."""

from __future__ import annotations

from datetime import datetime, timedelta

from noticiero.streaming.feed_entries import ITEM_SCHEMA, feed_entries, late_items, run_feed_entries_stream
from noticiero.streaming.vector_index import VECTOR_SCHEMA, index_table, rejected_counts, run_index_stream

T0 = datetime(2026, 3, 1, 12, 0, 0)


def item(poll_id, pos, link, poll_min, land_min, title="t", cats=None, published=None):
    # made-up RSS item: poll and landing times in minutes after T0
    return (poll_id, 1, T0 + timedelta(minutes=poll_min), T0 + timedelta(minutes=land_min), pos, title, link,
            published, None, cats, None)


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_feed_entries_first_appearance_late_and_restart(spark, scratch):
    src, ckpt, table = (str(scratch / p) for p in ("landed", "ckpt", "entries"))
    first = [
        item(10, 0, "a", 60, 61, cats=["Política"], published="Mon"),
        item(10, 1, "b", 60, 61),
        item(10, 1, "b", 60, 61),                 # re-delivered copy
        item(10, 2, None, 60, 61),                # no link
        item(10, 3, "c", 60, 61, title=None),     # no title
    ]
    second = [
        item(9, 0, "a", 50, 62, title="earlier poll of a, landed later"),
        item(11, 0, "d", 0, 200),                 # late: lands 200 minutes after its poll
        item(12, 0, "b", 90, 91),
    ]
    land(spark, first, ITEM_SCHEMA, src)
    run_feed_entries_stream(spark, src, ckpt, table)
    land(spark, second, ITEM_SCHEMA, src)
    run_feed_entries_stream(spark, src, ckpt, table)
    run_feed_entries_stream(spark, src, ckpt, table)   # nothing new: no change
    got = {r["link"]: r for r in feed_entries(spark, table).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"]["poll_id"], got["a"]["title"], got["a"]["date"], got["a"]["category"]) == (
        9, "earlier poll of a, landed later", "", "Sin categoría"
    )
    assert (got["b"]["poll_id"], got["b"]["item_pos"]) == (10, 1)
    land(spark, second[1:2], ITEM_SCHEMA, src)         # the late item is delivered again
    run_feed_entries_stream(spark, src, ckpt, table)
    assert tuple(late_items(spark, table).first()) == (1, 5)


def test_index_append_rejects_and_numbers_across_batches(spark, scratch):
    src, ckpt, table = (str(scratch / p) for p in ("landed", "ckpt", "index"))
    v = [0.0] * 64

    def row(cid, minute, emb):
        # made-up chunk vector rows
        return (cid, 1, T0 + timedelta(minutes=minute), "m", emb)

    land(spark, [row("1_p0", 1, v), row("1_p1", 1, None), row("0_p0", 1, v)], VECTOR_SCHEMA, src)
    run_index_stream(spark, src, ckpt, table)
    land(spark, [row("1_p0", 2, v), row("2_p0", 3, [1.0] * 63)], VECTOR_SCHEMA, src)
    run_index_stream(spark, src, ckpt, table)
    got = [(r["position"], r["chunk_id"]) for r in index_table(spark, table).orderBy("position").collect()]
    assert got == [(0, "0_p0"), (1, "1_p0"), (2, "1_p0")]
    assert {r["reason"]: r["rows"] for r in rejected_counts(spark, table).collect()} == {"null": 1, "wrong_width": 1}
