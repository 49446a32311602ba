"""A quality score from gradient-boosted trees over statistics of a document's text.

The trees are grown on histograms: each statistic is cut into bins once, and a
split is chosen from the sums of gradients in them.  All trees have the same
depth and are stored as flat arrays, so a batch of documents walks down every
tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.llm.word_hashes import window_hashes, word_hashes
from noticiero.session import cut_lineage
from noticiero.sources.tables import read_table

STATISTICS = (
    "log_words", "word_length", "capitals", "digits", "symbols", "sentence_marks", "spaces", "other_bytes",
    "byte_entropy", "distinct_words", "repeated_windows", "repeated_lines", "line_words", "top_word",
)


def text_statistics(text: str | None) -> np.ndarray:
    """STATISTICS of a text; all zero for a null or empty one."""
    out = np.zeros(len(STATISTICS))
    if not text:
        return out
    data = text.encode("utf-8", "surrogatepass")
    size = len(data)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    part = lambda chars: counts[np.frombuffer(chars, np.uint8)].sum() / size
    shares = counts[counts > 0] / size
    words = word_hashes(data)
    n = max(1, len(words))
    _, often = np.unique(words, return_counts=True)
    windows = window_hashes(words, 3)
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = part(b" \t\n\x0b\x0c\r")
    return np.array(
        [
            np.log1p(len(words)), size * (1 - spaces) / n, counts[65:91].sum() / size, counts[48:58].sum() / size,
            part(b"#*$%&|<>=+/\\_~^@{}[]"), part(b".,;:!?'\"()-"), spaces, counts[128:].sum() / size,
            -(shares * np.log2(shares)).sum(), len(often) / n, 1 - len(np.unique(windows)) / max(1, len(windows)),
            1 - len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))), often.max(initial=0) / n,
        ]
    )


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: node i of a level has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 1.0
) -> BoostedTrees:
    """Fit boosted trees by logistic loss; with no rows, every score is a half."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base, inner, width = float(np.log(share / (1 - share))), 2**depth - 1, x.shape[1]
    feature, cut, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, 2**depth))
    if not len(y):
        return BoostedTrees(base, feature, cut, leaf)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(width)], axis=1)
    offset = binned + np.arange(width) * bins
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + offset).ravel()
            sums = [np.bincount(at, np.repeat(w, width), many * width * bins).reshape(many, width, bins) for w in (slope, bend)]
            left = [s.cumsum(axis=2) for s in sums]
            whole = [s[:, :, -1:] for s in left]
            gain = sum((g**2 / (h + ridge)) for g, h in (left, [w - s for w, s in zip(whole, left, strict=True)]))
            gain = (gain - whole[0] ** 2 / (whole[1] + ridge))[:, :, :-1].reshape(many, -1)
            best = gain.argmax(axis=1)
            for i in np.flatnonzero(gain[np.arange(many), best] > 1e-9):
                feature[t, first + i], b = divmod(int(best[i]), bins - 1)
                cut[t, first + i] = edges[b, feature[t, first + i]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > cut[t, node])
        ends = node - inner
        g, h = (np.bincount(ends, w, 2**depth) for w in (slope, bend))
        leaf[t] = rate * g / (h + ridge)
        total += leaf[t, ends]
    return BoostedTrees(base, feature, cut, leaf)


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, stats: STATISTICS of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, stats array<double>")


def learn_quality(measured: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> BoostedTrees:
    """Trees fitted on the statistics of at most about `most_rows` labelled documents, chosen by hashed id.

    labels: doc_id, quality (0 or 1; others are ignored).
    """
    known = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / (1 << 30)
    known = known.filter(place * max(1, known.count()) < most_rows)
    rows = measured.join(known, "doc_id").select("doc_id", "stats", "quality").toPandas().sort_values("doc_id")
    x = np.stack(rows["stats"]) if len(rows) else np.zeros((0, len(STATISTICS)))
    return grow_trees(x, rows["quality"].to_numpy(float))


def score_documents(measured: DataFrame, model: BoostedTrees, threshold: float = 0.3) -> DataFrame:
    """measured without stats, plus score (0 to 1) and predicted (1 from the threshold on)."""
    kept = [c for c in measured.columns if c != "stats"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(len(kept)).to_pylist()).reshape(-1, len(STATISTICS))
            p = model.score(x)
            new = [pa.array(p), pa.array((p >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], [*kept, "score", "predicted"])

    schema = measured.select(*kept).schema.add("score", "double").add("predicted", "integer")
    return measured.select(*kept, "stats").mapInArrow(score, schema)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality_tables(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score, predicted for every document; a fifth of the labels, by a checksum of the id, is held out."""
    measured = cut_lineage(measure_documents(read_table(spark, root, "documents")))
    labels = read_table(spark, root, "labels").filter(~_held_out(F.col("doc_id")))
    rows = measured.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "stats")
    return score_documents(rows, learn_quality(measured, labels))
