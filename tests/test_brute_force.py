"""Queries without reference SQL, checked against direct Python forms.

Density clustering against an all-pairs form of its rule; greedy grouping
against the sequential walk; PCA against NumPy; the approximate searches
against the exact ones (recall); the sampled silhouette against the exact one.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute_force import leaf_clusters_brute, same_partition
from noticiero.plans import catalog
from noticiero.sources.tables import read_table



def py_tokens(text: str) -> list[str]:
    # letters and digits only (str.isalnum covers Unicode letters and digits)
    out, cur = [], []
    for ch in (text or "").lower():
        if ch.isalpha() or ch.isdecimal() or ch.isdigit() or ch.isnumeric():
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def py_hashed(text: str, dim: int = 256) -> np.ndarray:
    v = np.zeros(dim)
    for t in py_tokens(text):
        h = hashlib.md5(t.encode("utf-8")).hexdigest()
        v[int(h[:8], 16) % dim] += 1 if int(h[8], 16) % 2 == 0 else -1
    n = np.linalg.norm(v)
    return v / n if n > 0 else v


def greedy(ids: list[int], vecs: dict[int, np.ndarray], threshold: float) -> dict[int, int]:
    leader = {}
    for i, a in enumerate(ids):
        if a in leader:
            continue
        leader[a] = a
        for b in ids[i + 1 :]:
            if b not in leader and float(vecs[a] @ vecs[b]) >= threshold:
                leader[b] = a
    return leader


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


def test_pca_matches_numpy(spark, sf):
    pts = catalog.current_vectors(spark, sf).select("chunk_id", "embedding").toPandas().sort_values("chunk_id")
    x = np.stack([np.asarray(v, dtype=np.float64) for v in pts["embedding"]])
    xc = x - x.mean(axis=0)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    comps = vt[:3].T
    for j in range(3):
        if comps[np.argmax(np.abs(comps[:, j])), j] < 0:
            comps[:, j] *= -1
    expected = xc @ comps
    got = catalog.pca3_projection_tables(spark, sf).toPandas().set_index("chunk_id").loc[pts["chunk_id"]]
    assert np.allclose(got[["pc1", "pc2", "pc3"]].to_numpy(), expected, atol=1e-6)
    ratios = (s**2 / (s**2).sum())[:3]
    ev = catalog.pca3_explained_variance_tables(spark, sf).orderBy("component").toPandas()
    assert np.allclose(ev["ratio"], ratios, atol=1e-9)
    assert np.allclose(ev["cumulative"], np.cumsum(ratios), atol=1e-9)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [("a", (1.0, 0.0, 0.0))],
        [("a", (1.0, 0.0, 0.0)), ("b", (0.0, 1.0, 0.0))],
        [("a", (0.0, 0.0, 0.0)), ("b", (0.0, 0.0, 0.1)), ("c", (0.0, 0.0, 0.3)), ("d", (0.0, 0.0, 0.6))],
        [("a", (0.0, 0.0, 0.0)), ("b", (0.0, 0.0, 0.01)), ("c", (1.0, 0.0, 0.0)), ("d", (1.0, 0.0, 0.01))],
        [("a", (1.0, 0.0, 0.0)), ("b", (1.0, 0.0, 0.0)), ("c", (1.0, 0.0, 0.0))],
        [("a", (1.0, 0.0, 0.0)), ("b", (1.0, 0.0, 0.0)), ("c", (0.0, 1.0, 0.0)), ("d", (0.0, 1.0, 0.0)), ("e", (0.0, 0.0, 0.0))],
        [("p%02d" % i, (float(np.cos(i / 7.0)), float(np.sin(i / 7.0)), 0.001 * (i % 3))) for i in range(30)],
    ],
)
def test_density_clustering_small_sets(spark, points):
    # made-up 3-D points: empty, one point, two far points, a chain, two tight pairs,
    # all equal, two pairs of equal points and a zero point, an arc
    from noticiero.operators.density import leaf_clusters

    df = spark.createDataFrame([(i, *p) for i, p in points], "id string, x double, y double, z double")
    got = {r["id"]: r["cluster"] for r in leaf_clusters(df, 0.02).collect()}
    expected = leaf_clusters_brute([i for i, _ in points], np.array([p for _, p in points]).reshape(-1, 3), 0.02)
    assert same_partition(got, expected)


def test_knn_approx_recall(spark, sf):
    exact = catalog.knn_exact_tables(spark, sf).toPandas()
    approx = catalog.knn_approx_tables(spark, sf).toPandas()
    truth = exact.groupby("query_id")["neighbor_id"].apply(set)
    found = approx.groupby("query_id")["neighbor_id"].apply(set)
    recall = np.mean([len(found.get(q, set()) & t) / len(t) for q, t in truth.items()])
    assert recall >= 0.90
    assert set(found.index) == set(truth.index)
    assert (approx["query_id"] != approx["neighbor_id"]).all()
    assert not approx.duplicated(["query_id", "neighbor_id"]).any()
    assert np.allclose(approx["distance"], np.sqrt(approx["d2"]))


def test_similar_pairs_lsh_has_no_false_pairs(spark, data_dir):
    root = str(data_dir / "sf0.1")
    exact = {(r["id_a"], r["id_b"]): r["cosine"] for r in catalog.similar_pairs_tables(spark, root).collect()}
    approx = {(r["id_a"], r["id_b"]): r["cosine"] for r in catalog.similar_pairs_lsh_tables(spark, root).collect()}
    assert set(approx) <= set(exact)
    assert len(approx) >= 0.95 * len(exact)
    assert all(abs(approx[p] - exact[p]) <= 1e-6 for p in approx)


def test_sampled_silhouette_close_to_exact(spark, sf):
    exact = catalog.cluster_metrics_tables(spark, sf).first()["silhouette"]
    sampled = catalog.silhouette_sampled_tables(spark, sf).first()
    assert abs(sampled["silhouette"] - exact) <= 0.02
    assert sampled["sample_points"] >= min(sampled["points"], 10000)


def test_export_json_round_trip(spark, data_dir):
    root = str(data_dir / "odd")
    arts = {int(r["article_id"]): r for r in read_table(spark, root, "news_articles").collect()}
    for r in catalog.export_articles_json_tables(spark, root).collect():
        rec = json.loads(r["record"])
        assert list(rec) == ["id", "title", "link", "date", "text", "category"]
        a = arts[r["article_id"]]
        assert rec["id"] == a["article_id"]
        assert [rec[k] for k in ["title", "link", "date", "text", "category"]] == [
            a["title"], a["link"], a["date"], a["text"], a["category"]
        ]
        assert "\\u00" not in r["record"] or "\\u00" in json.dumps(rec, ensure_ascii=False)


def test_index_append_in_two_halves_equals_once(spark, data_dir, scratch):
    from noticiero.operators.vectors import append_to_index

    root = str(data_dir / "sf0.01")
    cv = read_table(spark, root, "chunk_vectors")
    cut = cv.agg(F.percentile_approx("embedded_ts", 0.5)).first()[0]
    path = str(scratch / "index")
    append_to_index(spark, path, cv.filter(F.col("embedded_ts") <= cut))
    append_to_index(spark, path, cv.filter(F.col("embedded_ts") > cut))
    twice = spark.read.parquet(path).orderBy("position").toPandas()
    once = catalog.append_vector_index_tables(spark, root).orderBy("position").toPandas()
    assert list(twice["position"]) == list(once["position"])
    assert list(twice["chunk_id"]) == list(once["chunk_id"])


def test_density_clustering_with_a_dense_region(spark, monkeypatch):
    # made-up points: most of them in one tight ball, the rest spread on the sphere,
    # with a small cell cap so the first grid must be refined
    from noticiero.operators import density

    rng = np.random.default_rng(7)
    ball = np.array([0.6, 0.8, 0.0]) + rng.normal(scale=0.003, size=(300, 3))
    spread = rng.normal(size=(60, 3))
    xyz = np.vstack([ball, spread])
    xyz /= np.linalg.norm(xyz, axis=1, keepdims=True)
    ids = [f"q{i:04d}" for i in range(len(xyz))]
    monkeypatch.setattr(density, "CELL_CAP", 16)
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in zip(ids, xyz)], "id string, x double, y double, z double")
    assert density.bounded_radius(df, len(ids)) < density.initial_radius(len(ids))
    got = {r["id"]: r["cluster"] for r in density.leaf_clusters(df, 0.02).collect()}
    assert same_partition(got, leaf_clusters_brute(ids, xyz, 0.02))
