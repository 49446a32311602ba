"""Whitening against NumPy over all rows."""

import numpy as np

from noticiero.llm.whitening import _squared_distances, whiten_vectors


def _rows() -> list[tuple]:
    draw = np.random.default_rng(4)
    spread = draw.normal(size=(12, 12)) * 0.2
    rows = [(i, (draw.normal(size=12) @ spread).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[5][1]) for i in range(400)] + [rows[7], (None, rows[8][1])]
    return rows


def test_whitened_rows_equal_numpy(spark):
    rows = _rows()
    odd = [(1, None), (2, []), (3, [1.0, None] * 6), (4, [float("nan")] * 12), (5, [float("inf")] * 12), (6, [1.0] * 11)]
    table = spark.createDataFrame([(*r, 9) for r in rows + odd], "vec_id long, embedding array<float>, n int")
    for copies in (True, False):
        x = np.floor(1024 * np.array([r[1] for r in rows]))
        fit = x if copies else np.unique(x, axis=0)
        values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
        want = np.abs((x - fit.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
        sums = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int)
        got = whiten_vectors(table, copies=copies).toPandas()
        assert len(got) == 8 * len(rows) and (got["n"] == len(fit)).all() and (got["identity_error"] < 1e-9).all()
        assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:8] / values.sum())
        got["size"] = got["whitened"].abs().round(6)
        mine = sorted((d, *s) for d, s in zip(got["deviation"][got["component"] == 1], got.sort_values("component", kind="stable")["size"].to_numpy().reshape(8, -1).T))
        theirs = sorted((d, *s) for d, s in zip(sums, want))
        assert np.allclose(np.array(mine, float), np.array(theirs, float), atol=1e-5)


def test_vectors_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whiten_vectors(table).count() == 0 and whiten_vectors(table.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {r["component"] for r in whiten_vectors(flat).collect()} == {1}


def test_distances_beyond_64_bits_are_null():
    x = np.array([[3, 0], [1 << 40, 0]])
    assert _squared_distances(x, 5, np.array([10, 0])) == [25, None]
