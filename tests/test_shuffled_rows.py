"""Embeddings and hashed grouping send no more rows between tasks than they need."""

import numpy as np

from noticiero.functions.hashing import hashed_embedding


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_are_embedded_where_they_lie(spark):
    texts = spark.createDataFrame([(1, "Uno dos, dos."), (2, None)], "key long, text string")
    vectors = hashed_embedding(texts, ["key"], "text")
    assert "Exchange" not in _plan(vectors)
    found = {r["key"]: np.array(r["embedding"]) for r in vectors.collect()}
    assert np.allclose(sorted(np.abs(found[1][found[1] != 0])), [1 / 5**0.5, 2 / 5**0.5]) and not found[2].any()
