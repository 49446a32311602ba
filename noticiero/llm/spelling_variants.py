"""Grouping of spelling variants: rare words one letter away from a much more frequent word.

Two words one edit apart share their first or their last half.  Words are grouped by
these halves, and the words of a task get a bit-sliced index: for each position
and letter, one bit per word that has the letter there.  A word is then compared with all words
of its group at once.  Letter by letter, four sets of words are kept as bits:
those equal so far, and those with one letter replaced, left out or put in, which read
the index at the same, the previous or the next position.  Bits stand in the
order of frequency, so the first one left is the most frequent near word, and
their number is that of the near words.  Pairs of words are never listed.

Large groups are dealt into blocks of bounded size, each compared with each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticiero.operators.sizing import broadcast_if_small
from noticiero.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCK_LETTERS = 1 << 16  # letters of the words that a task indexes at a time
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def letter_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, run: each maximal run of `min_length` letters or more in the text, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("run"))


def _halves(words: DataFrame, min_length: int) -> DataFrame:
    """word, n, size, ends, half: a word's first and last `size` // 2 letters, for `size` = its length and one less.

    Two words one edit apart meet at the length of the shorter one.
    """
    sizes = F.explode(F.filter(F.array(F.length("word"), F.length("word") - 1), lambda s: s >= min_length)).alias("size")
    halves = words.select("word", "n", sizes).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends"))
    half = F.when(F.col("ends"), F.expr("right(word, size div 2)")).otherwise(F.expr("left(word, size div 2)"))
    return halves.withColumn("half", half)


def _dealt(halves: DataFrame, block: int) -> DataFrame:
    """The rows of each group in cells (row, column), with `held` (the word is indexed there) and `asks` (it is looked up there).

    Large groups get several rows and columns, so that a cell indexes about
    `block` letters.  `bin` puts whole cells together, up to about the same size.
    """
    group = ["size", "ends", "half"]
    words, letters = F.count(F.lit(1)), F.count(F.lit(1)) * F.col("size")
    counts = cut_lineage(halves.groupBy(group).agg(words.alias("words"), F.ceil(letters / block).alias("parts")))
    large = counts.filter("parts > 1 AND words > 1").select(*group, F.least("parts", "words").alias("parts"))
    bins = counts.groupBy("size", "ends").agg(F.ceil(F.sum("words") * F.col("size") / block).alias("bins"))
    rows = halves.join(broadcast_if_small(large), group, "left").join(broadcast_if_small(bins), ["size", "ends"])
    rows = rows.withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    cell = lambda row, column: F.struct(F.col(row).alias("row"), F.col(column).alias("column"))
    rows = rows.withColumn("cell", F.explode(F.array_distinct(F.array(cell("own", "other"), cell("other", "own")))))
    return rows.select(
        *["word", "n", *group, "cell.row", "cell.column"],
        (F.col("cell.row") == F.col("own")).alias("held"),
        (F.col("cell.column") == F.col("own")).alias("asks"),
        F.pmod(F.xxhash64("half", "cell"), F.col("bins")).alias("bin"),
    )


def _codes(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the words as rows of a matrix, with zeros after their ends, and their lengths."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    out = np.zeros((len(words), width), dtype=np.uint32)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    out[np.arange(width) < lengths[:, None]] = letters
    return out, lengths


def _bits(flags: np.ndarray) -> np.ndarray:
    """Boolean rows packed into 64-bit words, lowest bit first."""
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), dtype=bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _below(limits: np.ndarray, words: int) -> np.ndarray:
    """For each limit, the set of the positions below it."""
    left = np.clip(limits[:, None] - 64 * np.arange(words), 0, 64).astype(np.uint64)
    return np.where(left == 64, _ALL, (np.uint64(1) << (left & np.uint64(63))) - np.uint64(1))


class _Position:
    """The index at one position: for each letter, the words that have it there."""

    def __init__(self, column: np.ndarray):
        self.letters, at = np.unique(column, return_inverse=True)
        self.sets = np.vstack([_bits(np.arange(len(self.letters))[:, None] == at), np.zeros((1, -(-len(column) // 64)), np.uint64)])

    def having(self, letters: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.letters, letters)
        known = self.letters[np.minimum(at, len(self.letters) - 1)] == letters
        return self.sets[np.where(known, at, len(self.letters))]


def near_words(held: list[str], asked: list[str], scope: np.ndarray, half: int = 0) -> np.ndarray:
    """For each asked word, the set of the held words that are one inserted, deleted or replaced letter away.

    asked: words of one length.  scope: the held words to compare each with, as
    bits.  With `half`, held words that share the first `half` letters are left out.
    """
    length = len(asked[0])
    codes, lengths = _codes(held, max(length + 2, max(map(len, held))))
    letters, _ = _codes(asked, length)
    equal, replaced, fewer, more = scope, *(np.zeros_like(scope) for _ in range(3))
    before, here = None, _Position(codes[:, 0])
    for i in range(length):
        after, letter = _Position(codes[:, i + 1]), letters[:, i]
        same = here.having(letter)
        more = (more | equal) & after.having(letter)
        fewer = equal if before is None else fewer & before.having(letter) | equal
        replaced = replaced & same | equal & ~same
        equal = equal & same
        if i + 1 == half:
            scope = ~equal
        before, here = here, after
    of = lambda n: _bits((lengths == n)[None, :])
    near = replaced & of(length) | fewer & of(length - 1) | (more | equal) & of(length + 1)
    return near & scope if half else near


def _first(sets: np.ndarray) -> np.ndarray:
    """The lowest position in each of the sets, none of them empty."""
    at = (sets != 0).argmax(axis=1)
    word = sets[np.arange(len(sets)), at]
    return 64 * at + np.bitwise_count((word & (~word + np.uint64(1))) - np.uint64(1))


def _found(table: pa.Table) -> pa.Table:
    """word, n_near, form, form_n: for each word that asks in these cells, its near words there and the most frequent one."""
    order = [("half", "ascending"), ("row", "ascending"), ("column", "ascending"), ("n", "descending"), ("word", "ascending")]
    table = table.sort_by(order)
    new = np.ones(table.num_rows + 1, dtype=bool)
    keys = [np.array(table.column(c).to_pylist(), dtype=object) for c in ("half", "row", "column")]
    new[1:-1] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    cell = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    several = np.diff(starts)[cell] > 1
    words, n = np.array(table.column("word").to_pylist(), dtype=object), table.column("n").to_numpy()
    held = table.column("held").to_numpy() & several
    asks = table.column("asks").to_numpy() & several
    size, ends = table.column("size")[0].as_py(), table.column("ends")[0].as_py()
    out: list[list] = [[], [], [], []]
    if held.any() and asks.any():
        before = np.concatenate([[0], np.cumsum(held)])[starts]
        names, counts = words[held].tolist(), n[held]
        shorter = _bits(np.array([[len(w) == size for w in names]]))
        lengths = np.array([len(w) for w in words])
        for length in (size, size + 1):
            rows = np.flatnonzero(asks & (lengths == length))
            if not len(rows):
                continue
            scope = _below(before[cell[rows] + 1], shorter.shape[1]) & ~_below(before[cell[rows]], shorter.shape[1])
            near = near_words(names, words[rows].tolist(), scope & shorter if length > size else scope, size // 2 if ends else 0)
            some = near.any(axis=1)
            best = _first(near[some])
            out[0] += words[rows[some]].tolist()
            out[1] += np.bitwise_count(near[some]).sum(axis=1).tolist()
            out[2] += [names[i] for i in best]
            out[3] += counts[best].tolist()
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.table([pa.array(x, k) for x, k in zip(out, kinds, strict=True)], names=["word", "n_near", "form", "form_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the last word reached from each word by following word -> form.

    Forms grow in frequency, so there are no circles; each round doubles the distance covered.
    """
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut_lineage(steps.join(further, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next IS NOT NULL").isEmpty():
            return steps


def spelling_variants(
    runs: DataFrame, word: str = "run", min_length: int = MIN_LENGTH, min_count: int = 2, ratio: int = 10, block: int = _BLOCK_LETTERS
) -> DataFrame:
    """word, form, root, n, n_near, form_n: one row per distinct word of `runs`.

    Words have at least `min_length` letters and `min_count` rows (n).  Near words
    differ by exactly one inserted, deleted or replaced letter (code point); n_near is
    their number.  form is the most frequent one, the first in code-point order
    of equals, if it is at least `ratio` times as frequent as the word; else
    form and form_n are null.  root is reached by following the forms.  Null
    words are left out; other columns are ignored.  min_length must be 2 or more.
    """
    counted = runs.select(F.col(word).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = cut_lineage(counted.filter((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    cells = _dealt(_halves(words, min_length), block)
    found = cells.groupBy("size", "ends", "bin").applyInArrow(_found, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    clear = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    all_words = words.join(near, "word", "left").select(
        "word",
        F.when(clear, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(clear, -F.col("best.less")).alias("form_n"),
    )
    all_words = cut_lineage(all_words)
    roots = _roots(all_words.filter("form IS NOT NULL"))
    named = all_words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return named.select("word", "form", "root", "n", "n_near", "form_n")
