"""Odd input of clustering, scores and chunk ids."""

from pyspark.sql import functions as F

from noticiero.functions.ids import parse_chunk_id
from noticiero.operators.density import leaf_clusters


def test_points_that_epsilon_joins_into_one_group_are_split(spark):
    rows = [("a", 1.0, 0.0, 0.0), ("b", 1.0, 0.001, 0.0), ("c", 1.0, 0.01, 0.0), ("d", 1.0, 0.011, 0.0)]
    got = {r["id"]: r["cluster"] for r in leaf_clusters(spark.createDataFrame(rows, "id string, x double, y double, z double"), 0.02).collect()}
    assert got["a"] == got["b"] != got["c"] == got["d"]


def test_a_chunk_id_with_a_newline_is_malformed(spark):
    rows = spark.createDataFrame([("12_p3\n",), ("12_p3",)], "c string").select(parse_chunk_id(F.col("c")).alias("x"))
    assert [r["x"]["valid"] for r in rows.collect()] == [False, True]
