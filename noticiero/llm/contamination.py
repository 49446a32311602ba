"""Benchmark passages in training documents, also when edited or paraphrased.

Word trigrams of the test items are counted over all documents.  Of the trigrams
that a stretch of a document shares with an item, the rarest ones are the seeds
that place the item there.  They are chosen among those found, so an edited copy
that kept only common trigrams has seeds too.  Where the words of the passage
allow a sufficient score at all, a Smith-Waterman alignment of the item's words
with the passage decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.llm.word_hashes import window_hashes, word_hashes
from noticiero.session import cut_lineage, in_text_batches
from noticiero.sources.tables import read_table

_PLAIN = bytes(0x20 if 0x20 < b < 0x7F and not chr(b).isalnum() else b for b in range(256))
_SIEVE = 1 << 20
_STRETCH = 512  # words of a document that are looked up together
_SEEDS = 8  # trigrams that place an item in a stretch


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words in lower case, without ASCII punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN))


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best Smith-Waterman score (match 1, mismatch and gap -1) and where in the passage it ends."""
    at = np.arange(1, len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1)
        # a gap in the item costs 1 for each word of the passage that it skips
        row[1:] = np.maximum(0, np.maximum.accumulate(step + at) - at)
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


def score_bounds(held: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each item, a score that no alignment with a passage exceeds.

    held: for the words of all items in a row, whether the passage has them;
    firsts: where each item begins.  A word that the passage lacks costs 1
    within the aligned part, so the best run of words is the bound.
    """
    # a fall below all sums before it starts each item anew
    sums = np.cumsum(np.insert(np.where(held, 1, -1), firsts, -len(held) - 1))
    return np.maximum.reduceat(sums - np.minimum.accumulate(sums), firsts + np.arange(len(firsts)))


class _Items(NamedTuple):
    """A bounded block of items: their numbers and words, and each trigram with its item, place and documents, in order."""

    numbers: list[int]
    words: list[np.ndarray]
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    spread: np.ndarray
    sieve: np.ndarray


def _items(benchmark: DataFrame, size: int) -> _Items:
    rows = ((r["item"], plain_words(r["text"])) for r in benchmark.toLocalIterator())
    rows = [(k, w) for k, w in rows if len(w) >= size]
    each = [window_hashes(w, size) for _, w in rows]
    grams = np.concatenate([np.zeros(0, np.uint64), *each])
    owner = np.repeat(np.arange(len(each)), [len(g) for g in each])
    place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in each)])
    sieve = np.zeros(_SIEVE, dtype=bool)
    sieve[(grams & np.uint64(_SIEVE - 1)).astype(np.int64)] = True
    order = np.argsort(grams, kind="stable")
    return _Items([k for k, _ in rows], [w for _, w in rows], grams[order], owner[order], place[order], np.zeros(len(grams), np.int64), sieve)


def _sieved(own: np.ndarray, items: _Items) -> np.ndarray:
    """Where a document's trigrams may be those of an item."""
    return np.flatnonzero(items.sieve[(own & np.uint64(_SIEVE - 1)).astype(np.int64)])


def _counted(items: _Items, docs: DataFrame, size: int) -> _Items:
    """items with the number of documents that hold each trigram."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        total = np.zeros(len(items.grams) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                own = window_hashes(plain_words(text.as_py()), size)
                own = np.unique(own[_sieved(own, items)])
                at = np.searchsorted(items.grams, own)
                total[at[np.append(items.grams, np.uint64(0))[at] == own]] += 1
        at = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    # a row for each trigram of the block's items at most
    found = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    shared.destroy()
    spread = np.zeros(len(items.grams), np.int64)
    spread[found["at"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return items._replace(spread=spread[np.searchsorted(items.grams, items.grams)])


def _has(passage: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which of the words are in the passage."""
    known = np.unique(passage)
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def _places(words: np.ndarray, items: _Items, size: int, least: float) -> set[tuple[int, int]]:
    """(item, start) where seeds place an item in a document and a score of `least` is possible; start is rounded down to 16."""
    own, found = window_hashes(words, size), set()
    hits = _sieved(own, items)
    for at in np.split(hits, np.flatnonzero(np.diff(hits // _STRETCH)) + 1):
        left = np.searchsorted(items.grams, own[at])
        count = np.searchsorted(items.grams, own[at], "right") - left
        rows = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        if not len(rows):
            continue
        item, start = items.owner[rows], np.repeat(at, count) - items.place[rows]
        likely = np.unique(item)
        texts = [items.words[k] for k in likely]
        sizes = np.array([len(w) for w in texts])
        reach = 24 + 2 * int(sizes.max())
        held = _has(words[max(0, at[0] - reach) : at[-1] + reach], np.concatenate(texts))
        likely = likely[score_bounds(held, np.cumsum(sizes) - sizes) >= least * sizes]
        keep = np.flatnonzero(np.isin(item, likely))
        keep = keep[np.lexsort((items.spread[rows[keep]], item[keep]))]
        # the rarest trigrams of each item, with all that are as rare as the last of them
        first = np.searchsorted(item[keep], item[keep])
        last = np.minimum(first + _SEEDS, np.searchsorted(item[keep], item[keep], "right")) - 1
        keep = keep[items.spread[rows[keep]] <= items.spread[rows[keep[last]]]]
        found.update(zip(item[keep].tolist(), (start[keep] // 16 * 16).tolist(), strict=True))
    return found


def _in_block(docs: DataFrame, benchmark: DataFrame, size: int, least: float) -> DataFrame:
    """item, doc_id, score, first_word, last_word for the items of one block."""
    shared = docs.sparkSession.sparkContext.broadcast(_counted(_items(benchmark, size), docs, size))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            found = []
            for doc, text in zip(*batch.columns, strict=True):
                words = plain_words(text.as_py())
                best: dict[int, tuple[float, int, int]] = {}
                for k, start in _places(words, items, size, least):
                    item = items.words[k]
                    slack = 8 + len(item) // 4
                    low = max(0, start - slack)
                    passage = words[low : start + 16 + len(item) + slack]
                    if score_bounds(_has(passage, item), np.zeros(1, np.int64))[0] < least * len(item):
                        continue
                    score, end = local_alignment(item, passage)
                    now = (score / len(item), max(0, low + end - len(item)), low + end)
                    best[k] = max(best.get(k, (0.0, 0, 0)), now)
                found += [(doc.as_py(), items.numbers[k], *v) for k, v in best.items() if v[0] >= least]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            names = ["doc_id", "item", "score", "first_word", "last_word"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    found = cut_lineage(docs.select("doc_id", "text").mapInArrow(align, "doc_id long, item long, score double, first_word long, last_word long"))
    shared.destroy()
    return found


@in_text_batches
def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, size: int = 3, least: float = 0.5, block: int = 20_000
) -> DataFrame:
    """doc_id, item_id, score, first_word, last_word: test items that a document holds.

    score is the alignment's share of the best possible one, `least` or more.
    Items are taken in blocks of about `block`, so what goes to the executors is
    bounded for any benchmark.  Items or documents with fewer than `size` words
    or with null text match nothing; repeated items and rows give one result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    numbered = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    numbered = cut_lineage(numbered.withColumn("item", F.monotonically_increasing_id()))
    blocks = -(-numbered.count() // block) or 1
    found = None
    for k in range(blocks):
        part = _in_block(docs, numbered.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k), size, least)
        found = part if found is None else found.unionByName(part)
    named = found.join(numbered.select("item", "item_id"), "item")
    best = F.max(F.struct("score", "first_word", "last_word")).alias("x")
    return named.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "x.*")


def contaminated_documents_tables(spark: SparkSession, root: str) -> DataFrame:
    """contaminated_documents over the documents and benchmark tables."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
