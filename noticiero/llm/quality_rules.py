"""Quality rules: repetition counts, and how far a text's make-up is from that of its language.

A text's histograms of character classes and of common words are compared with
those of each language over the whole corpus, by Jensen-Shannon distance.  The
common words of a language are those most frequent in its labelled documents.  A
text far from all languages, such as shouted, tabular or symbol-ridden text,
fails.  Short texts have ragged histograms, so they pass unless far off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticiero.llm.word_hashes import WORD_PATTERN
from noticiero.session import cut_lineage
from noticiero.sources.tables import read_table

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"

# Character classes: capitals, digits, sentence marks, symbols; all other letters and marks are the rest.
CHARACTER_CLASSES = ("A-ZÀÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ", "0-9", ".,;:!?'\"()-", r"#*$%&|<>=+/\\_~^@{}\[\]")


def common_words(docs: DataFrame, per_language: int = 8, most: int = 64) -> list[str]:
    """The most frequent words of each labelled language, over all of its documents.

    Where the languages have more than `most` such words together, those stay
    that make up the largest share of their language.  The words of the others
    then count as uncommon ones, in the references as in the texts.
    """
    words = docs.filter("lang IS NOT NULL").select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    counts = cut_lineage(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    first = counts.withColumn("place", place).filter(F.col("place") <= per_language)
    shares = first.join(counts.groupBy("lang").agg(F.sum("n").alias("all")), "lang").groupBy("word").agg(F.max(F.col("n") / F.col("all")).alias("share"))
    return [r["word"] for r in shares.orderBy(F.desc("share"), "word").limit(most).collect()]


def _shares(counts: str, total: str) -> Column:
    """An array of counts as shares; all zero for an empty text."""
    return F.transform(counts, lambda x: F.when(F.col(total) > 0, x / F.col(total)).otherwise(F.lit(0.0)))


def _entropy(shares: Column) -> Column:
    return F.aggregate(shares, F.lit(0.0), lambda a, x: a - F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The distance of two arrays of shares, from 0 to 1."""
    middle = F.zip_with(p, q, lambda x, y: (x + y) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), _entropy(middle) - (_entropy(p) + _entropy(q)) / 2))


def measured(docs: DataFrame, frequent: list[str]) -> DataFrame:
    """docs (doc_id, lang, text) with the counts and histograms that the rules use, in place of the text.

    frequent: the words that the word histogram counts one by one.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda chars: F.length(F.regexp_replace(text, f"[^{chars}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    first = docs.select(
        "doc_id", "lang",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
        F.length(F.regexp_replace(text, f"[{_SPACE}]+", "")).cast("bigint").alias("word_chars"),
        count(_SYMBOLS).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.array(*map(count, CHARACTER_CLASSES)).alias("marks"),
    )
    words = F.col("words")
    window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    common = F.filter("words", lambda w: w.isin(frequent))
    second = first.select(
        "doc_id", "lang", "word_chars", "n_symbols", "marks",
        F.size("words").cast("bigint").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.sort_array(F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"),
        common.alias("common"),
    )
    windows = F.col("windows")
    like = lambda w, k: F.coalesce(w["h"] == F.get(windows, k)["h"], F.lit(False))
    again = F.filter("windows", lambda w, k: like(w, k - 1) | like(w, k + 1))
    third = second.withColumn("places", F.sort_array(F.transform(again, lambda w: w["i"]))).drop("windows")
    places = F.col("places")
    # a repeated window adds the words up to the next one, three at most
    covered = F.transform("places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
    rest = F.col("word_chars") - F.aggregate("marks", F.lit(0), lambda a, x: a + x)
    common = [F.size("common") - F.size(F.array_remove("common", w)) for w in frequent]
    counted = third.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.aggregate(covered, F.lit(0), lambda a, x: a + x).cast("bigint").alias("n_repeat_words"),
        F.concat("marks", F.array(rest.cast("int"))).alias("chars"),
        F.array(*common, (F.col("n_words") - F.size("common")).cast("int")).alias("known"),
    )
    shares = {"char_shares": _shares("chars", "word_chars"), "word_shares": _shares("known", "n_words")}
    return counted.withColumns(shares).drop("chars", "known")


def language_references(rows: DataFrame, frequent: int, shared: int = 3) -> DataFrame:
    """One row: refs, an array with the mean histograms of each labelled language.

    The mean of all documents counts as `shared` more documents of each language.
    So a rare language has its own reference, yet a few odd texts under a label
    of their own do not set the rule for themselves.
    """
    sizes = {"chars": len(CHARACTER_CLASSES) + 1, "words": frequent + 1}
    mean = lambda name, n: F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(n)))
    usual = rows.filter("n_words >= 50 AND lang IS NOT NULL")
    means = usual.groupBy("lang").agg(
        mean("char_shares", sizes["chars"]).alias("chars"),
        mean("word_shares", sizes["words"]).alias("words"),
        F.count(F.lit(1)).alias("docs"),
    )
    means = cut_lineage(means)
    total = lambda name: F.array(*(F.sum(F.get(name, F.lit(i)) * F.col("docs")) / F.sum("docs") for i in range(sizes[name])))
    every = means.agg(*(total(name).alias(f"all_{name}") for name in sizes))
    smooth = lambda name: F.zip_with(name, f"all_{name}", lambda x, y: (x * F.col("docs") + y * shared) / (F.col("docs") + shared))
    return means.join(F.broadcast(every)).agg(F.collect_list(F.struct(*(smooth(name).alias(name) for name in sizes))).alias("refs"))


def judge_documents(docs: DataFrame, most_chars: float = 0.25, most_words: float = 0.35, sure_words: int = 100) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, char_distance, word_distance.

    docs: doc_id, text, lang.  base_failed: fewer than 50 words, or more than half
    of them in repeated three-word windows.  Others are kept if the nearest
    language is within both distances; texts under `sure_words` words get a
    quarter more room.  Null and empty texts have no words and fail.  Without
    any reference (no labelled language) the distances are null and decide nothing.
    Repeated rows come out as often as they went in; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    frequent = common_words(docs)
    rows = cut_lineage(measured(docs, frequent))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = lambda mine, theirs: F.array_min(F.transform("refs", lambda r: jensen_shannon(F.col(mine), r[theirs])))
    judged = rows.join(F.broadcast(language_references(rows, len(frequent)))).withColumns(
        {"base_failed": failed, "char_distance": near("char_shares", "chars"), "word_distance": near("word_shares", "words")}
    )
    room = F.when(F.col("n_words") < sure_words, 1.25).otherwise(1.0)
    limits = (("char_distance", most_chars), ("word_distance", most_words))
    close = reduce(Column.__and__, (F.coalesce(F.col(c) <= most * room, F.lit(True)) for c, most in limits))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & close).alias("kept"), "char_distance", "word_distance",
    )


def judged_documents_tables(spark: SparkSession, root: str) -> DataFrame:
    """judge_documents over the documents table."""
    return judge_documents(read_table(spark, root, "documents"))
