"""Density clustering of made-up points with many copies, in a region that epsilon joins into one group."""

import numpy as np
from brute_force import leaf_clusters_brute, same_partition

from noticiero.operators import density


def test_copies_are_one_place(spark, monkeypatch):
    rng = np.random.default_rng(5)
    spots = np.array([1.0, 0.0, 0.0]) + rng.normal(scale=0.02, size=(70, 3))
    xyz = np.vstack([spots, np.repeat(spots[:3], 60, axis=0)])
    ids = [f"q{i:04d}" for i in range(len(xyz))]
    sizes = []
    search = density.nearest_with_doubling
    monkeypatch.setattr(density, "nearest_with_doubling", lambda points, *rest, **named: sizes.append(points.count()) or search(points, *rest, **named))
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in zip(ids, xyz, strict=True)], "id string, x double, y double, z double")
    got = {r["id"]: r["cluster"] for r in density.leaf_clusters(df, 0.1).collect()}
    assert same_partition(got, leaf_clusters_brute(ids, xyz, 0.1))
    assert max(sizes) == len(spots)


def test_nearest_search_meets_few_pairs_and_keeps_ties(spark, monkeypatch):
    monkeypatch.setattr(density, "FEW_PAIRS", 0)
    draw = np.random.default_rng(3)
    # two dense spots of 900 points each, none too full for a cell, and one point with two equally near ones
    xyz = np.concatenate([draw.normal(c, 0.004, (900, 3)) for c in (0.3, 0.7)] + [[[5.0, 5, 5], [5.25, 5, 5], [4.75, 5, 5]]])
    rows = [(f"p{i:04}", *map(float, p), f"p{i:04}") for i, p in enumerate(xyz)]
    points = spark.createDataFrame(rows, "id string, x double, y double, z double, grp string")
    r = density.bounded_radius(points, len(rows))
    cells = density._cells(points, r).groupBy("cx", "cy", "cz").count().collect()
    assert sum(c["count"] ** 2 for c in cells) <= density.MEAN_CAP * len(rows)
    found = {f["id"]: (f["d"], f["nid"], f["ngrp"]) for f in density.nearest_other(points, points, 0.5).collect()}
    apart = np.sqrt(((xyz[:, None] - xyz[None]) ** 2).sum(axis=2)) + np.diag(np.full(len(xyz), np.inf))
    assert len(found) == len(rows) and found["p1800"] == (0.25, "p1801", "p1801")
    assert all(abs(found[f"p{i:04}"][0] - d) < 1e-12 for i, d in enumerate(apart.min(axis=1)))
