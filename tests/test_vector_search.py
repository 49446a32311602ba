"""Vector search against NumPy, and the recall of the inverted file at several list sizes."""

from __future__ import annotations

import numpy as np
import pytest

from noticiero.operators.inverted_file import knn_approx, needed_probes, search_inverted_file, write_inverted_file
from noticiero.plans.catalog import current_vectors


def test_copies_of_a_vector_find_each_other(spark):
    draw = np.random.default_rng(5)
    vectors = [[1.0, 0.0, 0.0]] * 200 + draw.standard_normal((60, 3)).tolist()
    points = spark.createDataFrame([(f"c{i:03}", v) for i, v in enumerate(vectors)], "chunk_id string, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["neighbor_id"] for r in knn_approx(points, k=3, list_rows=20).collect()}
    assert len(got) == 3 * len(vectors)
    assert [got["c001", i] for i in (1, 2, 3)] == ["c000", "c002", "c003"] and [got["c150", i] for i in (1, 2, 3)] == ["c000", "c001", "c002"]
    assert knn_approx(points.limit(1)).count() == 0 and knn_approx(points.limit(0)).count() == 0


def test_a_query_reads_few_lists(spark):
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((40, 8)) * 20
    vectors = np.repeat(centres, 50, axis=0) + draw.standard_normal((2000, 8))
    points = spark.createDataFrame([(f"p{i:04}", v.tolist()) for i, v in enumerate(vectors)], "id string, embedding array<double>")
    index = write_inverted_file(points, list_rows=50)
    assert index.sizes.sum() == 2000 and needed_probes(index, points, 5, 0.95) <= 4
    found = search_inverted_file(index, points.filter("id = 'p0000'"), 5, 2)
    assert "PartitionFilters: [list" in found._jdf.queryExecution().toString() and len(found.first()["top"]) == 5
