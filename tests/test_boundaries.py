"""Hand-made boundary rows for the text, label and vector operators.

Every input here is made up for the test: short invented sentences, chunk ids
with broken shapes, zero and repeated vectors.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from noticiero.operators import labels as L
from noticiero.operators.vectors import l2_normalize_vectors

ARTICLE_SCHEMA = "article_id bigint, title string, text string"


def sentence(n_chars: int, end: str = ".") -> str:
    body = ("palabra " * (n_chars // 8 + 1))[: n_chars - 1].rstrip()
    return (body + "x" * (n_chars - 1 - len(body))) + end


def articles(spark, rows):
    return spark.createDataFrame(rows, ARTICLE_SCHEMA)


@pytest.mark.parametrize(
    "chunk_id, valid, article_id, pos",
    [
        ("12_p3", True, 12, 3),
        ("12_p03", True, 12, 3),
        ("x_p1_p2", False, None, None),
        ("12-p3", False, None, None),
        ("nopart", False, None, None),
        ("_p3", False, None, None),
        ("12_p", False, None, None),
        ("99999999999999999999_p1", False, None, None),
        ("１２_p3", False, None, None),
    ],
)
def test_chunk_id_rule(spark, chunk_id, valid, article_id, pos):
    df = spark.createDataFrame([(chunk_id, 1)], "chunk_id string, cluster int")
    r = L.parse_chunk_ids(df).first()
    assert (r["valid"], r["article_id"], r["pos"]) == (valid, article_id, pos)


def test_latest_label_wins_and_ties_go_to_larger_cluster(spark):
    rows = [
        ("1_p0", 3, 1, "2026-01-01 00:00:00"),
        ("1_p0", 5, 2, "2026-01-02 00:00:00"),
        ("1_p1", 2, 1, "2026-01-02 00:00:00"),
        ("1_p1", 7, 2, "2026-01-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "chunk_id string, cluster int, run_id bigint, assigned_ts string").withColumn(
        "assigned_ts", F.to_timestamp("assigned_ts")
    )
    got = {r["chunk_id"]: r["cluster"] for r in L.current_cluster_labels(df).collect()}
    assert got == {"1_p0": 5, "1_p1": 7}
