"""Language identification as a mixture: which languages a text holds, in which shares.

Each language is a distribution over hashed letter trigrams.  A document's
shares come from expectation-maximisation over its trigrams.  Languages are
added in order of their share as long as the log-likelihood gains more than a
penalty, so a quotation of some length counts and chance resemblance does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noticiero.sources.tables import read_table

UNKNOWN = "und"
_BUCKETS = 1 << 15
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def letter_trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's letter trigrams, and how often each occurs.

    Letters count in lower case; everything between words is one boundary.
    """
    total: np.ndarray | None = None
    for start in range(0, len(text or ""), _PIECE):
        piece = f" {text[start : start + _PIECE].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(0))
        codes = codes[(codes > 0) | (np.append(np.uint32(1), codes[:-1]) > 0)].astype(np.uint64)
        middle = codes[1:-1]
        if not len(middle):
            continue
        grams = (codes[:-2] << np.uint64(42)) ^ (middle << np.uint64(21)) ^ codes[2:]
        grams = (grams[middle > 0] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
        counts = np.bincount(grams.astype(np.int64), minlength=_BUCKETS)
        total = counts if total is None else total + counts
    if total is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    buckets = np.flatnonzero(total)
    return buckets, total[buckets]


def learn_languages(labelled: DataFrame, per_language: int = 2000) -> tuple[list[str], np.ndarray]:
    """The languages in code-point order and log-probabilities of their trigrams.

    labelled: id, text, lang.  About `per_language` documents of each language are
    read, those with the smallest hashed ids; their trigrams are counted on the
    executors, and languages x buckets numbers reach the driver.
    """
    counts = labelled.filter("lang IS NOT NULL").groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    place = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(counts), "lang").filter(place * F.col("docs") < per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                buckets, n = letter_trigrams(text.as_py())
                sums.setdefault(lang, np.zeros(_BUCKETS, np.int64))[buckets] += n
            for lang, total in sums.items():
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"]
                )

    grams = sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    found = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    table = np.full((len(langs), _BUCKETS), 0.2)
    np.add.at(table, (np.searchsorted(langs, found["lang"].to_numpy(str)) if langs else [], found["bucket"].to_numpy(int)), found["n"])
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _shares(odds: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood they reach."""
    share = np.full(len(odds), 1 / len(odds))
    for _ in range(rounds if len(odds) > 1 else 0):
        share = share * (odds @ (counts / (share @ odds))) / counts.sum()
    return share, float(np.log(share @ odds) @ counts)


def mixture(table: np.ndarray, buckets: np.ndarray, counts: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the table that a text's trigrams come from, the largest share first, and their shares."""
    logs = table[:, buckets].astype(np.float64)
    odds = np.exp(logs - logs.max(axis=0))
    share, _ = _shares(odds, counts)
    order = np.argsort(-share, kind="stable")
    singles = np.log(np.maximum(odds, 1e-300)) @ counts
    best, value = (order[:1], np.ones(1)), singles[order[0]]
    for size in range(2, len(order) + 1):
        if share[order[size - 1]] < 0.02:
            break
        some, reached = _shares(odds[order[:size]], counts)
        if reached - value <= penalty * np.log(counts.sum() + 1):
            break
        best, value = (order[:size], some), reached
    if len(best[0]) == 1:
        best = (np.argsort(-singles, kind="stable")[:1], best[1])
    rank = np.argsort(-best[1], kind="stable")
    return best[0][rank], best[1][rank]


def identify_languages(docs: DataFrame, languages: list[str], table: np.ndarray, text: str = "text", penalty: float = 5.0) -> DataFrame:
    """docs plus lang_pred, score, languages and shares.

    lang_pred is the language with the largest share, `und` for a text that is
    null or has no letter (or if no language was learned).  score is its share,
    drawn towards an even split when the text is short.
    """
    names = ["lang_pred", "score", "languages", "shares"]
    kept = [c for c in docs.columns if c not in names]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(batch.num_columns - 1):
                buckets, counts = letter_trigrams(value.as_py()) if languages else ((), ())
                if not len(buckets):
                    rows.append((UNKNOWN, 0.0, [], []))
                    continue
                found, share = mixture(table, buckets, counts, penalty)
                n = float(counts.sum())
                score = (share[0] * n + 2 / len(languages)) / (n + 2)
                rows.append((languages[found[0]], min(1.0, float(score)), [languages[i] for i in found], share.tolist()))
            types = (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64()))
            new = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], [*kept, *names])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    schema = schema.add("languages", T.ArrayType(T.StringType())).add("shares", T.ArrayType(T.DoubleType()))
    return docs.select(*kept, F.col(text).alias("_read")).mapInArrow(predict, schema)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4 == 2


def _learned(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    return learn_languages(docs.filter(~_held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang"))


def document_languages_tables(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score, languages, shares for every document.

    Languages are learned from three quarters of the documents, by a checksum of their ids.
    """
    docs = read_table(spark, root, "documents")
    rows = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(rows, *_learned(docs)).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents with one language for at least half of their text, with all their columns unchanged."""
    whole = docs.select(F.struct("*").alias("_doc"))
    known = identify_languages(whole, *_learned(docs), text="_doc.text")
    return known.filter((F.col("lang_pred") != UNKNOWN) & (F.get("shares", F.lit(0)) >= 0.5)).select("_doc.*")
