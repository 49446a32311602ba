"""A training mix with a target weight for each source, dealt into shards.

Each source's documents fall into blocks by hash.  The blocks are permuted, and
the source gives as many as its target needs: whole passes over all blocks
first, then part of one more.  A splitting tree deals these exact quotas to the
output shards: each node draws, by the multivariate hypergeometric law, how
many blocks of each source go to its first half.  A shard so gets its own run
of every source's permuted blocks, and shuffles its rows by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticiero.operators.hot_keys import join_counted
from noticiero.llm.word_hashes import WORD_PATTERN
from noticiero.operators.sequence import number_rows
from noticiero.session import cut_lineage
from noticiero.sources.tables import read_table

_TREE_STEP = 4  # levels of the splitting tree dealt in one pass


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """totals (source, source_size, ...) plus target, the words that the mix takes of each source.

    Sources by code point, null last, weigh `weights` in turn and share the sum
    of all sizes.  A target stops at `most` times its source's size; the excess
    is shared by weight among the others until none is above.
    """
    numbered = number_rows(totals, [F.col("source").asc_nulls_last()], "_rank", start=0)
    weighed = cut_lineage(
        numbered.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int")))
    )
    room = F.col("source_size") * most
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = room <= F.col("_weight") * share
        taken, weight = weighed.agg(
            F.coalesce(F.sum(F.when(full, room)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0))
        ).first()
        new = (total - taken) / weight if weight else share
        if new <= share:
            break
        share = new
    target = F.least(room.cast("double"), F.col("_weight") * F.lit(float(share)))
    return weighed.withColumn("target", target).drop("_rank", "_weight")


def split_quotas(quotas: dict[str, np.ndarray], first: int, shards: int, levels: int, seed: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Nodes (first shard, shards, start, count) after some levels; start and count hold a number for each source."""
    start, count = quotas["start"], quotas["count"]
    if shards == 1 or levels == 0:
        yield first, shards, start, count
        return
    half, total = shards // 2, int(count.sum())
    draw = np.random.default_rng([seed, first, shards])
    own = draw.multivariate_hypergeometric(count, round(total * half / shards), method="marginals")
    yield from split_quotas({"start": start, "count": own}, first, half, levels - 1, seed)
    yield from split_quotas({"start": start + own, "count": count - own}, first + half, shards - half, levels - 1, seed)


def _deal(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """source, start, count, first: each shard's run of each source's block draws."""

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("source", na_position="last")
        runs = {c: pdf[c].to_numpy(np.int64) for c in ("start", "count")}
        parts = [
            pd.DataFrame({"source": pdf["source"].to_numpy(), "start": s, "count": n, "first": first, "shards": k})
            for first, k, s, n in split_quotas(runs, int(pdf["first"].iloc[0]), int(pdf["shards"].iloc[0]), _TREE_STEP, seed)
        ]
        return pd.concat(parts).query("count > 0")

    nodes = quotas.withColumn("first", F.lit(0).cast("bigint")).withColumn("shards", F.lit(shards).cast("bigint"))
    for _ in range(0, max(1, (shards - 1).bit_length()), _TREE_STEP):
        nodes = nodes.groupBy("first", "shards").applyInPandas(split, "source string, start long, count long, first long, shards long")
    return nodes


def mixing_plan(sized: DataFrame, shard_words: int = 4_000_000, blocks: int = 4096, seed: int = 17) -> DataFrame:
    """source, block, rows, source_size, target, draws: how often and into which shards each block goes.

    sized: source, block, place, size for each document.  draws is an array of
    (shard, copy, last): a null `last` takes the whole block, otherwise only
    documents with a `place` up to it, where a source's last part ends.
    """
    parts = cut_lineage(
        sized.groupBy("source", "block").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    )
    totals = cut_lineage(source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("parts"))))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    known = parts.join(totals, same(parts, totals)).drop(totals["source"])
    passes = known.withColumn("copy", F.explode(F.array(*(F.lit(i).cast("bigint") for i in range(4)))))
    left = F.col("target") - F.col("copy") * F.col("source_size")
    passes = passes.withColumn("left", left).filter("left > 0")
    order = Window.partitionBy("source", "copy").orderBy(F.xxhash64("block", "copy", F.lit(seed)), "block")
    passes = passes.withColumn("turn", F.row_number().over(order) - 1).withColumn(
        "before", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    )
    passes = cut_lineage(passes.filter("before < left").withColumn("turn", F.col("turn") + F.col("copy") * F.col("parts")))

    # the block in which a source's target ends gives only its first documents
    cut = passes.filter("before + words > left").select("source", "block", "copy", (F.col("left") - F.col("before")).alias("need"))
    inside = sized.join(F.broadcast(cut) if cut.count() <= 100_000 else cut, sized["source"].eqNullSafe(cut["source"]) & (sized["block"] == cut["block"]))
    inside = inside.select(sized["source"], sized["block"], "copy", "need", "place", "size").filter("size > 0")
    upto = Window.partitionBy("source", "block", "copy").orderBy("place")
    ends = inside.withColumn("sum", F.sum("size").over(upto)).filter("sum - size / 2 <= need")
    ends = ends.groupBy("source", "block", "copy").agg(F.max("place").alias("last"))
    is_cut = F.col("before") + F.col("words") > F.col("left")
    p, e = passes.alias("p"), ends.alias("e")
    on = F.col("p.source").eqNullSafe(F.col("e.source")) & (F.col("p.block") == F.col("e.block")) & (F.col("p.copy") == F.col("e.copy"))
    draws = p.join(e, on, "left").select("p.*", F.when(is_cut, F.coalesce("e.last", F.lit(-1).cast("bigint"))).alias("last"))
    draws = cut_lineage(draws)

    quotas = draws.groupBy("source").agg(F.min("turn").alias("start"), F.count(F.lit(1)).alias("count"))
    words = totals.agg(F.sum("target")).first()[0] or 0
    runs = _deal(quotas, max(1, round(words / shard_words)), seed)
    turns = runs.select("source", F.col("first").alias("shard"), F.explode(F.sequence(F.col("start"), F.col("start") + F.col("count") - 1)).alias("turn"))
    d, t = draws.alias("d"), turns.alias("t")
    dealt = d.join(t, F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.turn") == F.col("t.turn"))).select("d.*", "t.shard")
    taken = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("shard", "copy", "last"))).alias("draws"))
    k, g = known.alias("k"), taken.alias("g")
    return cut_lineage(
        k.join(g, F.col("k.source").eqNullSafe(F.col("g.source")) & (F.col("k.block") == F.col("g.block")), "left").select(
            "k.source", "k.block", "rows", "source_size", "target", "g.draws"
        )
    )


def _sized(docs: DataFrame, blocks: int = 4096) -> DataFrame:
    """docs plus size (words), block and place, both from a hash of the document's id."""
    mark = F.xxhash64(F.col("doc_id").cast("string"))
    return docs.withColumns(
        {
            "size": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("bigint"),
            "block": F.pmod(mark, F.lit(blocks)),
            "place": F.shiftrightunsigned(mark, 1),
        }
    )


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """rows joined with the plan of their block, and the draws that take them."""
    key = F.xxhash64(F.col("source").isNull(), "source", "block").alias("_key")
    keyed = plan.select(key, "rows", "source_size", "target", "draws")
    taken: Column = F.filter("draws", lambda d: d["last"].isNull() | (F.col("place") <= d["last"]))
    return join_counted(rows.withColumn("_key", key), keyed, "_key", "rows").withColumn("draws", F.coalesce(taken, F.array())).drop("_key", "rows")


def mix_documents(docs: DataFrame, shard_words: int = 4_000_000, seed: int = 17) -> DataFrame:
    """docs as the mix takes them, plus mix_shard: one partition's run of rows for each shard, shuffled.

    A document that the mix repeats comes out once for each time, at most three.
    Null texts have no words; reruns give the same mix.  Rows with one doc_id
    are taken together.  All columns of docs pass unchanged, but for an own
    mix_shard, which is replaced.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "mix_shard")).alias("_doc")
    rows = _sized(docs.select(whole, "doc_id", "text", "source")).drop("doc_id", "text")
    plan = mixing_plan(cut_lineage(rows.select("source", "block", "place", "size")), shard_words, seed=seed)
    drawn = _planned(rows, plan).withColumn("_draw", F.explode("draws"))
    order = F.xxhash64("place", "_draw.copy", F.lit(seed))
    dealt = drawn.select("_doc", F.col("_draw.shard").alias("mix_shard"), order.alias("_order"))
    return dealt.repartition("mix_shard").sortWithinPartitions("mix_shard", "_order").select("_doc.*", "mix_shard")


def mixed_sizes_tables(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, size, source_size, target, taken: how many words the mix takes of each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    rows = cut_lineage(_sized(docs).drop("text"))
    taken = _planned(rows, mixing_plan(rows)).withColumn("taken", F.col("size") * F.size("draws"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
