"""Density clustering of 3-D points (single linkage with leaf selection) as Spark joins.

With one point per core neighbourhood and clusters of at least two points,
the clusters are found without building the dendrogram:

1. nn(p) = the nearest other point (ties: smaller id), dnn(p) its distance.
2. Trees = connected parts of the graph p - nn(p); each holds one mutual pair.
3. Groups = trees joined whenever two of their points are at most epsilon apart.
4. t(G) = the smallest distance from a point of G to a point outside G.
5. A point of G is in G's cluster iff dnn(p) < t(G); all other points are -1.

One tree makes everything noise.  When epsilon joins every tree into one group,
the group is split at the heaviest between-tree edge of the minimum spanning
tree, with t = that edge's weight for both sides.

Equal points are one place: its copies are each other's nearest points.  Places
are grouped through cells of diagonal epsilon.  All places of a cell are within
epsilon of each other, so a cell is in one group, and a surface of given size
has a bounded number of cells, however many points it holds.  One place stands
for each cell at first; single distances are needed only where two groups meet.

Nearest searches are grid equi-joins: a point looks into the 27 cells around
its own, with cell size r, which finds every point within r exactly.  Points
without an answer within r go to the next round with r doubled.  The join feeds
a partial minimum of plain distances in the same stage, so candidate pairs are
streamed, neither sorted nor stored; a dense cell is split by AQE's skew-join handling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticiero.operators.hot_keys import join_counted
from noticiero.operators.sequence import number_rows
from noticiero.session import cut_lineage

NOISE = -1
MAX_ROUNDS = 200
# Largest cell occupancy of the first grid, the mean one that its points see, and the limits of its refinement.
CELL_CAP = 2048
MEAN_CAP = 32
# Pairs within cells that are met at once without a finer grid, which would only cost rounds.
FEW_PAIRS = 1 << 22
MAX_SHRINK = 12
MIN_RADIUS = 1e-9
# Components broadcast their labels up to this many nodes.
BROADCAST_NODES = 1_000_000
# Nodes that a task holds while it turns edges into stars.
STAR_NODES = 1_000_000
OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]

NEAREST_SCHEMA = "id string, nid string, ngrp string, d double"


def _cells(df: DataFrame, r: float) -> DataFrame:
    return (
        df.withColumn("cx", F.floor(F.col("x") / r).cast("long"))
        .withColumn("cy", F.floor(F.col("y") / r).cast("long"))
        .withColumn("cz", F.floor(F.col("z") / r).cast("long"))
    )


def _neighbour_cells(df: DataFrame, r: float, cols: list[str]) -> DataFrame:
    """Each row once per cell of its 3x3x3 neighbourhood (cell size r), other columns renamed col__c."""
    off = F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(e)) for a, b, e in OFFSETS]))
    # a small table may lie in one file, though its pairs are many
    spread = df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, "x", "y", "z")
    return _cells(spread, r).withColumn("_o", off).select(
        (F.col("cx") + F.col("_o")[0]).alias("cx"),
        (F.col("cy") + F.col("_o")[1]).alias("cy"),
        (F.col("cz") + F.col("_o")[2]).alias("cz"),
        *[F.col(c).alias(f"{c}__c") for c in cols],
    )


def _distance(prefix: str = "") -> Column:
    dx = F.col("x") - F.col(f"x{prefix}")
    dy = F.col("y") - F.col(f"y{prefix}")
    dz = F.col("z") - F.col(f"z{prefix}")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def nearest_other(queries: DataFrame, candidates: DataFrame, r: float) -> DataFrame:
    """id, nid, ngrp, d: each query's nearest candidate of another grp among its 27 cells.

    The answer is exact whenever d <= r.  Inputs: id, x, y, z, grp.  The pairs of
    the cell equi-join are met twice: first for the smallest distance alone, whose
    aggregation needs no sort, then for the candidates at that distance; ties go to
    the smaller candidate id.
    """
    c = _cells(candidates, r).select("cx", "cy", "cz", "id", "x", "y", "z", "grp")

    def pairs(asking: DataFrame) -> DataFrame:
        # the queries are copied to the cells, as fewer are left in each round
        return _neighbour_cells(asking, r, asking.columns).join(c, ["cx", "cy", "cz"]).filter(F.col("grp") != F.col("grp__c"))

    asking = queries.select("id", "x", "y", "z", "grp")
    least = pairs(asking).groupBy(F.col("id__c").alias("id")).agg(F.min(_distance("__c")).alias("d"))
    at_least = pairs(asking.join(least, "id")).filter(_distance("__c") == F.col("d__c"))
    best = at_least.groupBy("id__c", "d__c").agg(F.min(F.struct(F.col("id").alias("nid"), F.col("grp").alias("ngrp"))).alias("b"))
    return best.select(F.col("id__c").alias("id"), "b.nid", "b.ngrp", F.col("d__c").alias("d"))


def initial_radius(n: int) -> float:
    """A cell size giving a few points per cell for n points on the unit sphere."""
    return min(2.0, max(1e-4, math.sqrt(4.0 * math.pi * 8.0 / max(n, 1))))


def bounded_radius(points: DataFrame, n: int, cell_cap: int | None = None) -> float:
    """The starting cell size, shrunk until no cell holds more than cell_cap points, and those of most points hold few.

    The cell join costs the square of a cell's occupancy, so a dense region
    (one topic holding a large share of all points) starts on a finer grid;
    points there find their neighbours early and the doubling rounds take the
    sparse rest.  Each check is one count per cell (partial aggregation).
    """
    cell_cap = CELL_CAP if cell_cap is None else cell_cap
    r = initial_radius(n)
    for _ in range(MAX_SHRINK):
        held = _cells(points, r).groupBy("cx", "cy", "cz").count()
        top, pairs = held.agg(F.max("count"), F.sum(F.col("count") * F.col("count"))).first()
        most = max(FEW_PAIRS, MEAN_CAP * n)
        if top is None or (top <= cell_cap and pairs <= most) or r <= MIN_RADIUS:
            break
        r = max(MIN_RADIUS, r * min(cell_cap / top, most / pairs) ** 0.5)
    return r


def nearest_with_doubling(points: DataFrame, n: int, done_by_group: bool = False, asking: DataFrame | None = None) -> DataFrame:
    """id, nid, ngrp, d: exact nearest point of another grp for every point that has one.

    With done_by_group, a group stops as soon as one of its points has an exact
    answer (enough for the smallest outgoing distance of the group); the other
    points of a finished group get no row.  `asking` (id) names the points to
    answer, all by default.
    """
    pts = cut_lineage(points.select("id", "x", "y", "z", "grp"))
    r = bounded_radius(pts, n)
    found: DataFrame | None = None
    pending = wanted = pts if asking is None else cut_lineage(pts.join(asking.select("id"), "id", "left_semi"))
    for _ in range(MAX_ROUNDS):
        exact = cut_lineage(nearest_other(pending, pts, r)).filter(F.col("d") <= r)
        found = exact if found is None else found.unionByName(exact)
        # the unanswered points (or groups) are derived from the written answers
        if done_by_group:
            done = found.join(pts.select("id", "grp"), "id").select("grp").distinct()
            pending = wanted.join(done, "grp", "left_anti")
        else:
            pending = wanted.join(found.select("id"), "id", "left_anti")
        if r >= 4.0 or pending.isEmpty():
            return found
        r *= 2.0
    raise RuntimeError("nearest neighbours did not settle")


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same connections as the edges (a, b) of a partition, each component as a star around its smallest id."""
    parent: dict = {}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def stars() -> pd.DataFrame:
        return pd.DataFrame({"a": [root(x) for x in parent], "b": list(parent)})

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        if len(parent) > STAR_NODES:
            yield stars()
            parent.clear()
    if parent:
        yield stars()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """id, comp (smallest id of its component) by min-label rounds with shortcutting.

    Long chains would take many rounds, so each partition first turns its edges into stars.
    """
    edges = edges.select("a", "b")
    edges = cut_lineage(edges.mapInPandas(_stars, edges.schema).filter("a != b"))
    both = cut_lineage(
        edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        .distinct()
    )
    label = cut_lineage(nodes.select("id").distinct().withColumn("comp", F.col("id")))
    # labels of few nodes fit every task, which saves a round most of its shuffles
    side = F.broadcast if label.count() <= BROADCAST_NODES else lambda df: df
    for _ in range(MAX_ROUNDS):
        via = both.join(side(label.select(F.col("id").alias("v"), F.col("comp").alias("lv"))), "v").groupBy(
            F.col("u").alias("id")
        ).agg(F.min("lv").alias("m"))
        step = label.join(side(via), "id", "left").select(
            "id", F.col("comp").alias("old"), F.least(F.col("comp"), F.coalesce(F.col("m"), F.col("comp"))).alias("c1")
        )
        # shortcut: take the label of the label; the change flag rides along
        hop = step.alias("s").join(side(step.alias("t")), F.col("s.c1") == F.col("t.id"), "left").select(
            F.col("s.id").alias("id"),
            F.least(F.col("s.c1"), F.coalesce(F.col("t.c1"), F.col("s.c1"))).alias("comp"),
            F.col("s.old").alias("old"),
        )
        new = cut_lineage(hop.withColumn("_chg", F.col("comp") != F.col("old")).drop("old"))
        label = new.select("id", "comp")
        if new.filter("_chg").isEmpty():
            return label
    raise RuntimeError("components did not settle")


def _pairs_within(points: DataFrame, eps: float) -> DataFrame:
    """Distinct (a, b) grp pairs with a point pair at distance <= eps, a < b."""
    q = _cells(points, eps).select("cx", "cy", "cz", "x", "y", "z", "grp")
    c = _neighbour_cells(points, eps, ["x", "y", "z", "grp"])
    c = c.join(q.select("cx", "cy", "cz").distinct(), ["cx", "cy", "cz"], "left_semi")
    pairs = q.join(c, ["cx", "cy", "cz"]).filter((F.col("grp") < F.col("grp__c")) & (_distance("__c") <= eps))
    return pairs.select(F.col("grp").alias("a"), F.col("grp__c").alias("b")).distinct()


def _border(points: DataFrame, r: float) -> DataFrame:
    """The points that can have a point of another grp within r: those of cells with two groups around them."""
    held = _cells(points, r).select("cx", "cy", "cz", "grp").distinct()
    off = F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(e)) for a, b, e in OFFSETS]))
    around = held.withColumn("_o", off).groupBy(*[(F.col(c) + F.col("_o")[i]).alias(c) for i, c in enumerate(("cx", "cy", "cz"))])
    mixed = around.agg(F.min("grp").alias("_a"), F.max("grp").alias("_b")).filter("_a != _b").select("cx", "cy", "cz")
    return cut_lineage(_cells(points, r).join(mixed, ["cx", "cy", "cz"], "left_semi").drop("cx", "cy", "cz"))


def _relabelled(points: DataFrame, links: DataFrame) -> DataFrame:
    """points with the groups joined that links (a, b) connect."""
    joined = connected_components(links.select(F.explode(F.array("a", "b")).alias("id")), links)
    found = points.join(joined.select(F.col("id").alias("grp"), F.col("comp").alias("_to")), "grp", "left")
    return cut_lineage(found.withColumn("grp", F.coalesce("_to", "grp")).drop("_to"))


def _stand_ins(places: DataFrame) -> DataFrame:
    """node, grp, id, x, y, z: one place of each node."""
    first = places.groupBy("node").agg(F.min(F.struct("id", "x", "y", "z", "grp")).alias("w"))
    return first.select("node", "w.*")


def _groups(places: DataFrame, near: DataFrame, reach: float) -> DataFrame:
    """id, x, y, z, node, grp: places joined by nearest neighbours and by distances up to reach.

    A node is a cell of diagonal `reach`, or a single place if reach is 0.
    """
    side = reach / math.sqrt(3.0) * (1.0 - 1e-9)
    node = F.concat_ws(",", *[F.floor(F.col(c) / side).cast("string") for c in "xyz"]) if reach > 0 else F.col("id")
    noded = cut_lineage(places.select("id", "x", "y", "z", node.alias("node")).withColumn("grp", F.col("node")))
    ends = near.select("id", "nid").join(noded.select("id", F.col("node").alias("a")), "id")
    links = ends.join(noded.select(F.col("id").alias("nid"), F.col("node").alias("b")), "nid").select("a", "b")
    if reach > 0:
        links = links.unionByName(_pairs_within(_stand_ins(noded), reach))
    grouped = _relabelled(noded, cut_lineage(links.filter("a != b").distinct()))
    if reach > 0:
        links = cut_lineage(_pairs_within(_border(grouped, reach), reach))
        grouped = grouped if links.isEmpty() else _relabelled(grouped, links)
    return grouped


def _heaviest_split(groups: DataFrame, reach: float) -> DataFrame:
    """id, grp, t: two sides of the heaviest edge of the spanning tree over groups that distances up to reach connect.

    Boruvka rounds over the shortest edge of each pair of groups: every component
    takes its lightest outgoing edge (distance, then ids), components merge, until one is left.
    """
    border = _border(groups, reach)
    q, c = _cells(border, reach), _neighbour_cells(border, reach, ["id", "x", "y", "z", "grp"])
    close = q.join(c, ["cx", "cy", "cz"]).filter((F.col("grp") < F.col("grp__c")) & (_distance("__c") <= reach))
    key = F.struct(_distance("__c").alias("d"), F.least("id", "id__c").alias("lo"), F.greatest("id", "id__c").alias("hi"))
    edges = cut_lineage(close.groupBy(F.col("grp").alias("a"), F.col("grp__c").alias("b")).agg(F.min(key).alias("k")))
    nodes = cut_lineage(groups.select(F.col("grp").alias("id")).distinct())
    comp = nodes.withColumn("comp", F.col("id"))
    chosen: DataFrame | None = None
    for _ in range(MAX_ROUNDS):
        ends = edges.join(comp.select(F.col("id").alias("a"), F.col("comp").alias("ca")), "a")
        ends = ends.join(comp.select(F.col("id").alias("b"), F.col("comp").alias("cb")), "b").filter("ca != cb")
        both = ends.select("k", "a", "b", F.explode(F.array("ca", "cb")).alias("comp"))
        best = both.groupBy("comp").agg(F.min(F.struct("k", "a", "b")).alias("w")).select("w.*").distinct()
        best = cut_lineage(best)
        if best.isEmpty():
            break
        chosen = best if chosen is None else cut_lineage(chosen.unionByName(best))
        comp = connected_components(nodes, chosen.select("a", "b"))
    else:
        raise RuntimeError("the spanning tree did not settle")
    top = chosen.orderBy(F.col("k").desc()).first()
    rest = chosen.filter((F.col("k.lo") != top["k"]["lo"]) | (F.col("k.hi") != top["k"]["hi"])).select("a", "b")
    sides = connected_components(nodes, rest).select(F.col("id").alias("grp"), "comp")
    return groups.join(sides, "grp").select("id", F.col("comp").alias("grp"), F.lit(float(top["k"]["d"])).alias("t"))


def _outgoing(groups: DataFrame, reach: float) -> DataFrame:
    """grp, t: the smallest distance from a place of each group to a place outside.

    Stand-ins of the nodes give a distance that t can't exceed; only nodes that
    can hold a closer pair are then compared place by place.
    """
    nodes = cut_lineage(_stand_ins(groups))
    found = nearest_with_doubling(nodes, nodes.count(), done_by_group=True)
    bound = cut_lineage(found.join(nodes.select("id", "grp"), "id").groupBy("grp").agg(F.min("d").alias("t")))
    if reach == 0:
        return bound
    # each group looks as far as it must, on a grid of that size
    far = F.col("t") * (1.0 + 1e-9) + 2.0 * reach
    asking = nodes.join(bound, "grp").withColumn("far", far).withColumn("level", F.ceil(F.log2(F.col("far") / reach)).cast("int"))
    levels = [r["level"] for r in asking.select("level").distinct().collect()]
    size = F.lit(reach) * F.pow(F.lit(2.0), F.col("level"))
    off = F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(e)) for a, b, e in OFFSETS]))
    cell = lambda c: F.floor(F.col(c) / size).cast("long")
    keys = ["level", "cx", "cy", "cz"]
    q = asking.withColumn("_o", off).select(
        "level", *[(cell(c) + F.col("_o")[i]).alias(f"c{c}") for i, c in enumerate("xyz")], "far", "grp", "node", "x", "y", "z"
    )
    c = nodes.withColumn("level", F.explode(F.array(*map(F.lit, levels)))).select(
        "level", *[cell(c).alias(f"c{c}") for c in "xyz"], *[F.col(c).alias(f"{c}__c") for c in ("grp", "node", "x", "y", "z")]
    )
    close = q.join(c, keys).filter((F.col("grp") != F.col("grp__c")) & (_distance("__c") <= F.col("far")))
    close = cut_lineage(close.select("node", "node__c"))
    own = groups.select("node", "grp", "x", "y", "z")
    other = groups.select(*[F.col(c).alias(f"{c}__c") for c in ("node", "x", "y", "z")])
    return close.join(own, "node").join(other, "node__c").groupBy("grp").agg(F.min(_distance("__c")).alias("t"))


def leaf_clusters(points: DataFrame, epsilon: float = 0.02) -> DataFrame:
    """id, cluster for 3-D points (id string, x, y, z double); -1 is noise."""
    if epsilon < 0:
        raise ValueError("epsilon must be >= 0")
    every = cut_lineage(points.select(F.col("id").cast("string").alias("id"), "x", "y", "z"))
    noise = every.select("id", F.lit(NOISE).cast("int").alias("cluster"))
    places = cut_lineage(every.groupBy("x", "y", "z").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    n = places.count()
    if n < 2:
        return noise
    # 1. nearest neighbour of every place without copies
    single = places.filter("copies = 1")
    near = cut_lineage(nearest_with_doubling(places.withColumn("grp", F.col("id")), n, asking=single).select("id", "nid", "d"))
    # 2. each tree has one mutual pair or one place with copies
    back = near.select(F.col("id").alias("nid"), F.col("nid").alias("id"))
    if near.join(back, ["id", "nid"]).count() // 2 + places.filter("copies > 1").count() <= 1:
        return noise
    # 3. groups: trees joined by places within epsilon; if that joins all, those of a smaller distance
    reach = epsilon
    groups = _groups(places, near, reach)
    while groups.select("grp").distinct().limit(2).count() == 1:
        reach /= 2.0
        groups = _groups(places, near, reach)
    # 4. smallest outgoing distance per group
    if reach < epsilon:
        member = _heaviest_split(groups, 2.0 * reach)
    else:
        member = groups.select("id", "grp").join(_outgoing(groups, reach), "grp")
    # 5. a point is in its group's cluster when dnn < t
    inside = member.join(near.select("id", "d"), "id", "left").withColumn("_in", F.coalesce("d", F.lit(0.0)) < F.col("t"))
    inside = cut_lineage(inside)
    firsts = inside.filter("_in").groupBy("grp").agg(F.min("id").alias("_first"))
    numbered = number_rows(firsts, ["_first"], "_label", start=0)
    labelled = inside.join(numbered.select("grp", "_label"), "grp", "left").select(
        "id", F.when(F.col("_in"), F.col("_label")).otherwise(F.lit(NOISE)).cast("int").alias("cluster")
    )
    answers = cut_lineage(places.join(labelled, "id").drop("id"))
    return join_counted(every, answers, ["x", "y", "z"], "copies").select("id", "cluster")
