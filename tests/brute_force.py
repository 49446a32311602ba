"""Small brute-force versions of the pairwise operators, used as test oracles."""

from __future__ import annotations

import numpy as np


def leaf_clusters_brute(ids: list[str], xyz: np.ndarray, epsilon: float) -> dict[str, int]:
    """Direct O(n^2) form of the density clustering rule; labels are arbitrary ints."""
    n = len(ids)
    order = np.argsort(np.array(ids, dtype=object))
    ids = [ids[i] for i in order]
    xyz = xyz[order]
    d = np.sqrt(((xyz[:, None, :] - xyz[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    if n < 2:
        return {i: -1 for i in ids}
    nn = np.argmin(d, axis=1)  # ids sorted, so ties go to the smaller id
    dnn = d[np.arange(n), nn]

    def components(adj_pairs, size):
        parent = list(range(size))

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        for a, b in adj_pairs:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        return [find(i) for i in range(size)]

    tree = components([(i, int(nn[i])) for i in range(n)], n)
    if len(set(tree)) == 1:
        return {i: -1 for i in ids}
    links = [(i, j) for i in range(n) for j in range(i + 1, n) if d[i, j] <= epsilon and tree[i] != tree[j]]
    group = components([(i, j) for i, j in links] + [(i, int(nn[i])) for i in range(n)], n)
    if len(set(group)) == 1:
        # Kruskal over all pairs; the between-tree edges of the MST, heaviest removed
        edges = sorted((d[i, j], i, j) for i in range(n) for j in range(i + 1, n))
        parent = list(range(n))

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        mst = []
        for w, i, j in edges:
            ri, rj = find(i), find(j)
            if ri != rj:
                parent[max(ri, rj)] = min(ri, rj)
                mst.append((w, i, j))
        between = [e for e in mst if tree[e[1]] != tree[e[2]]]
        heavy = max(between)
        keep = [(i, j) for w, i, j in mst if (w, i, j) != heavy]
        group = components(keep, n)
        t = {g: heavy[0] for g in set(group)}
    else:
        t = {}
        for g in set(group):
            inside = np.array([x == g for x in group])
            t[g] = d[np.ix_(inside, ~inside)].min()
    labels = {}
    for i in range(n):
        labels[ids[i]] = group[i] if dnn[i] < t[group[i]] else -1
    return labels


def same_partition(a: dict, b: dict) -> bool:
    """True when two labelings are the same partition (noise -1 must match exactly)."""
    if a.keys() != b.keys():
        return False
    fwd, back = {}, {}
    for k in a:
        x, y = a[k], b[k]
        if (x == -1) != (y == -1):
            return False
        if x == -1:
            continue
        if fwd.setdefault(x, y) != y or back.setdefault(y, x) != x:
            return False
    return True
