"""The stages of the corpus pipeline on odd rows made up for the tests."""

import corpus_pipeline
import numpy as np
import pyarrow as pa

from noticiero.llm import ngram_join
from noticiero.llm.contamination import contaminated_documents
from noticiero.llm.quality_rules import common_words

SCHEMA = "doc_id long, text string, lang string, source string, score double, size long, target string, place string, row string, n_chars int"


def _documents(spark):
    draw = np.random.default_rng(12)
    texts = [" ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in draw.integers(0, 600, 80)) for _ in range(12)]
    own = (0.5, 99, "own", "here", "r", 7)
    rows = [(i, t, "en", "s0" if i % 2 else None, *own) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], "en", "s1", *own), (None, texts[5] + " end", "en", "s1", *own)]
    rows += [(None, "x y " + texts[11], None, None, *own), (50, None, None, None, *own), (51, "", "en", "s0", *own)]
    return spark.createDataFrame(rows, SCHEMA), texts


def test_stages_keep_own_columns_and_handle_odd_ids(spark, tmp_path):
    docs, texts = _documents(spark)
    spark.createDataFrame([(0, texts[11])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    own = lambda df: {(r["score"], r["size"], r["target"], r["place"], r["row"]) for r in df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0
        out = spark.read.parquet(corpus_pipeline.write_checkpoint_table(stage(spark, docs, str(tmp_path))))
        assert out.columns[: len(docs.columns)] == docs.columns and own(out) == {(0.5, 99, "own", "here", "r")}, name
        left = [r["text"] for r in out.collect()]
        if name == "languages":
            assert sorted(left) == sorted(r["text"] for r in docs.filter("text <> ''").collect())
        if name == "near_duplicates":
            assert len([t for t in left if t]) == 12 and len(left) == 14
        if name == "benchmarks":
            assert not any(t and texts[11] in t for t in left) and len(left) == docs.count() - 2


def test_common_words_are_learned_for_each_language(spark):
    rows = [("aa", "ba ba ba bo bo bi"), ("cc", "ku ku ky"), (None, "zz zz zz zz"), ("aa", None)]  # made-up languages
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert set(common_words(docs, per_language=2)) == {"ba", "bo", "ku", "ky"} and common_words(docs, most=1) == ["ku"]
    assert common_words(docs.limit(0)) == []


def test_items_are_found_by_common_trigrams_beside_rarer_ones(spark):
    # the edited copy keeps trigrams that every document holds, and has some of the item's rarest ones elsewhere
    words = [f"w{i}" for i in range(40)]
    edited = [w if i % 9 else "new" for i, w in enumerate(words)]
    rows = [(i, " ".join(words)) for i in range(30)] + [(90, " ".join(edited)), (91, " ".join(edited + ["far"] * 300 + words[17:20]))]
    docs = spark.createDataFrame(rows + [(92, " ".join(["other"] * 50 + words[:5]))], "doc_id long, text string")
    found = contaminated_documents(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == {*range(30), 90, 91}


def test_a_task_gets_few_long_texts_at_once(spark, monkeypatch):
    count, most = ngram_join._repeated_slots, []

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    def noted(docs, *settings):
        most.append(docs.select("text").mapInArrow(sizes, "size long").agg({"size": "max"}).first()[0])
        return count(docs, *settings)

    monkeypatch.setattr(ngram_join, "_repeated_slots", noted)
    docs = spark.range(0, 4000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
    found = ngram_join.similar_documents(docs)
    assert most[0] < 10_000_000 and found.filter("component_id = 0").count() == 4000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
