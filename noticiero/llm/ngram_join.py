"""Near-duplicate documents: an exact Jaccard join over word shingles.

Shingles are put in one order for all documents: those of a single document first, then
rare ones, and frequent ones (in `frequent` documents or more) last.  If two sets overlap enough, they
share a token within the first part of this order, their prefix.  Tokens of a single document
fill the prefix but need no index, so most documents without copies have no keys at all.  A rare token
is indexed alone.  For a document whose prefix reaches frequent tokens, these
are dealt into small classes by hash, the prefix is extended until it holds
enough tokens beyond the first of each class, and two-token combinations of a
class are indexed instead.  So a passage that thousands of documents quote
brings no candidates unless it makes up most of a document.

Two documents share no more than the smaller number of their tokens that occur
elsewhere.  This limits the size of a document's partners: pages of one template
with texts of their own leave a key before they are compared.

Candidates are checked against an upper bound of their overlap, then on their
texts.  Only the connected classes are needed, so groups of near copies are not
compared pair by pair.  A first step compares each document with the first ones of
a few of its keys, in random orders, which joins most near copies.  The last step uses all keys
and compares only documents that are still in different classes: those of
a rare token with each other, and for a key of frequent tokens what lies
outside its largest class with the rest, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.llm.word_hashes import mix, shingle_set
from noticiero.operators.density import connected_components
from noticiero.operators.hot_keys import join_counted
from noticiero.operators.sizing import broadcast_if_small
from noticiero.session import cut_lineage, in_text_batches
from noticiero.sources.tables import read_table

_PRINT_BITS = 48  # of a shingle's hash, for counting
_SLOT_BITS = 26  # size of the tables of repeated and of frequent shingles: 8 MB each for any input
_BINS = 256  # of the overlap bound
_SMALL_SET = 24
_SKETCH = 8  # keys of each kind that look for likely pairs
_BAND = 1.34  # linked sets differ in size by less than this factor


def _repeated_slots(docs: DataFrame, size: int, frequent: int) -> np.ndarray:
    """Two packed bit tables: they mark the shingles in two documents or more, and in `frequent` or more.

    Each batch sends its sorted shingles as gaps, one row for each range of the
    hash space.  The byte planes of the gaps keep the zero bytes together.
    """
    range_bits = min(16, max(6, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1))
    low = _PRINT_BITS - range_bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.concatenate([np.zeros(0, np.uint64), *(shingle_set(t.as_py(), size) for t in batch.column(0))])
            prints >>= np.uint64(64 - _PRINT_BITS)
            prints.sort()
            cuts = np.searchsorted(prints, np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(low))
            parts = [(r, p) for r, p in enumerate(np.split(prints, cuts)) if len(p)]
            gaps = [np.diff(p, prepend=np.uint64(r << low)).view(np.uint8).reshape(-1, 8).T.tobytes() for r, p in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _ in parts], pa.int32()), pa.array(gaps, pa.binary())], ["part", "gaps"]
            )

    def mark(pdf):
        import pandas as pd

        r = int(pdf["part"].iloc[0])
        prints = np.concatenate(
            [
                np.cumsum(np.ascontiguousarray(np.frombuffer(g, np.uint8).reshape(8, -1).T).view(np.uint64).ravel())
                for g in pdf["gaps"]
            ]
        )
        prints.sort()
        bits = np.zeros((2, 1 << (_SLOT_BITS - range_bits)), dtype=bool)
        for table, least in zip(bits, (2, frequent), strict=True):
            many = prints[least - 1 :][prints[least - 1 :] == prints[: max(0, len(prints) - least + 1)]]
            table[(many >> np.uint64(_PRINT_BITS - _SLOT_BITS)).astype(np.int64)] = True
        return pd.DataFrame({"part": [r], "bits": [np.packbits(bits, axis=1).tobytes()]})

    sent = docs.select("text").mapInArrow(send, "part int, gaps binary")
    tables = np.zeros((2, 1 << range_bits, 1 << (_SLOT_BITS - range_bits - 3)), dtype=np.uint8)
    for row in sent.groupBy("part").applyInPandas(mark, "part int, bits binary").toLocalIterator():
        tables[:, row["part"]] = np.frombuffer(row["bits"], np.uint8).reshape(2, -1)
    return tables.reshape(2, -1)


def _combinations(tokens: np.ndarray, need: int, band: int) -> np.ndarray:
    """Index keys from the frequent tokens of a set, for one band of set sizes.

    tokens: in order.  A class of tokens keeps two of them in common unless all
    but one are lost, so the prefix must hold `need` tokens beyond the first of
    each class.  Very small sets index single tokens.
    """
    salt = np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    least = _BAND**band
    if least < _SMALL_SET:
        return mix(tokens[:need] + salt)
    group = mix(tokens ^ salt) % np.uint64(least / 4)
    later = np.ones(len(tokens), dtype=bool)
    later[np.unique(group, return_index=True)[1]] = False
    end = int(np.searchsorted(np.cumsum(later), need)) + 1
    order = np.argsort(group[:end], kind="stable")
    g, t = group[:end][order], tokens[:end][order]
    keys, step = [], 1
    while step < end and (same := g[step:] == g[:-step]).any():
        keys.append(mix(t[:-step][same] * np.uint64(3) + t[step:][same] + salt))
        step += 1
    return np.concatenate(keys)


def _overlap_bins(tokens: np.ndarray) -> bytes:
    """Counts of the tokens by hash; the smaller counts of two sets bound their overlap."""
    counts = np.bincount((tokens & np.uint64(_BINS - 1)).astype(np.int64), minlength=_BINS)
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def _signatures(docs: DataFrame, size: int, percent: int, shared: Broadcast) -> DataFrame:
    """doc_id, n, reach, set_key, bins, rare, frequent: what the join needs of each document.

    shared: the tables of repeated and of frequent shingles.  reach: the size of the largest set that this one can link with.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, common = shared.value
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for text in batch.column(1):
                s = shingle_set(text.as_py(), size)
                n = len(s)
                slot = (s >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
                again, many = ((t[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool) for t in (repeated, common))
                elsewhere = s[again]
                prefix = (n - (percent * n + 99) // 100 + 1) if n else 0
                left = max(0, prefix - n + len(elsewhere))  # the others come first and fill the prefix
                rare, keys = s[again & ~many][:left], np.zeros(0, np.uint64)
                if len(rare) < left:
                    band = int(np.log(n) / np.log(_BAND))
                    keys = np.concatenate([_combinations(s[many], left - len(rare), b) for b in (band, band + 1)])
                reach = (100 + percent) * len(elsewhere) // percent - n
                set_key = blake2b(s.tobytes(), digest_size=16).digest()
                for to, x in zip(out, (n, reach, set_key, _overlap_bins(elsewhere), rare, keys), strict=True):
                    to.append(x)
            lists = [
                pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, x)], dtype=np.int32), np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64)
                )
                for x in out[4:]
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, k) for x, k in zip(out, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=False)), *lists],
                ["doc_id", "n", "reach", "set_key", "bins", "rare", "frequent"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n long, reach long, set_key binary, bins binary, rare array<long>, frequent array<long>"
    )


def _pair_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition, sorted by their first column, in tables that cut no group of equal values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.column(0).to_numpy()
        last = int(np.searchsorted(at, at[-1]))
        if last or (held and held[-1].column(0)[0].as_py() != at[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _rare_pairs(keys: DataFrame, frequent: int) -> DataFrame:
    """a, b: documents of different classes that share a rare token and may be similar by size.

    keys: key, doc_id, n, reach, comp, first (the document's smallest key).  A rare token
    is in fewer than `frequent` documents, so its pairs are few.  Documents with
    the same smallest key meet there and not at their other keys.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            key, doc, n, reach, comp, first = (table.column(i).to_numpy() for i in range(6))
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for step in range(1, frequent):
                same = key[step:] == key[:-step]
                if not same.any():
                    break
                keep = same & (comp[step:] != comp[:-step]) & (n[step:] <= reach[:-step]) & (n[:-step] <= reach[step:])
                keep &= (first[step:] != first[:-step]) | (key[step:] == first[step:])
                a.append(doc[:-step][keep])
                b.append(doc[step:][keep])
            yield _pair_batch(np.concatenate(a), np.concatenate(b))

    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(pairs, "a long, b long")


def _likely_pairs(firsts: DataFrame) -> DataFrame:
    """a, b: each document with the first documents of some of its keys, in two random orders of all documents.

    Near copies have most of their smallest keys in common, so these keys mostly have
    the same first document and bring one or two pairs for each order.
    """
    few = F.concat(F.slice("rare", 1, _SKETCH), F.slice("frequent", 1, _SKETCH))
    keys = cut_lineage(firsts.select(F.explode(few).alias("key"), "doc_id", "n", "reach"))
    order = lambda i: F.struct(F.xxhash64(F.lit(i), "doc_id").alias("h"), F.col("doc_id").alias("p"), F.col("n").alias("m"), F.col("reach").alias("r"))
    pivots = keys.groupBy("key").agg(F.array(F.min(order(0)), F.min(order(1))).alias("pivots"), F.count(F.lit(1)).alias("rows"))
    pairs = join_counted(keys, cut_lineage(pivots.filter("rows > 1")), "key", "rows").select("doc_id", "n", "reach", F.inline("pivots"))
    pairs = pairs.filter("doc_id != p AND n <= r AND m <= reach")
    return pairs.select(F.least("doc_id", "p").alias("a"), F.greatest("doc_id", "p").alias("b"))


def _bins(column: list[bytes]) -> np.ndarray:
    wide = any(len(x) != _BINS for x in column)
    rows = [np.frombuffer(x, np.uint8 if len(x) == _BINS else np.uint32) for x in column]
    return np.stack([x.astype(np.uint32) for x in rows] if wide else rows)


def _dealt(rows: DataFrame, block: int) -> DataFrame:
    """The rows of each key in groups `at`: about `block` of its documents, and as many that ask, those outside its main class.

    rows: key, doc_id, comp, main, rows and outside (the key's documents, and those outside main).
    Each asking document meets each document of the key in one group.
    """
    deal = lambda count: F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(count) / block))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(count) / block) - 1))
    members = rows.withColumns({"member": deal("rows"), "asking": each("outside"), "asks": F.lit(False)})
    asking = rows.filter("comp != main").withColumns({"member": each("rows"), "asking": deal("outside"), "asks": F.lit(True)})
    return members.unionByName(asking).withColumn("at", F.xxhash64("key", "member", "asking"))


def _open_pairs(keys: DataFrame, nodes: DataFrame, percent: int, block: int = 4096) -> DataFrame:
    """a, b: documents of different classes that share a key and whose bins allow a link.

    keys: key, doc_id, n, reach, comp.  In each key, the documents outside its largest class meet all others of
    another class.  Both sides are dealt into blocks, a task holds one block of
    each at a time, and only pairs within the bound are returned.
    Two documents return at the first of the `few` smallest keys that both have,
    or at keys before it, not at all they share.
    """
    sizes = keys.groupBy("key", "comp").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("least"), F.max("reach").alias("most"))
    main = sizes.groupBy("key").agg(
        F.max(F.struct("size", "comp")).alias("main"), F.sum("size").alias("rows"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    main = main.filter("rows > main.size AND least <= most")
    main = cut_lineage(main.selectExpr("key", "main.comp AS main", "rows", "rows - main.size AS outside", "least", "most"))
    met = join_counted(keys, main, "key", "rows").filter("least <= reach AND n <= most")
    rows = met.join(nodes.select("doc_id", "bins", "few"), "doc_id")
    dealt = _dealt(rows, block).select("at", "n", "doc_id", "comp", "key", "reach", "bins", "few", "asks")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            at, n, doc, comp, key, reach = (table.column(i).to_numpy() for i in range(6))
            asks = table.column(8).to_numpy()
            cuts = np.flatnonzero(np.diff(at)) + 1
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for rows in np.split(np.arange(len(at)), cuts):
                members = rows[~asks[rows]]
                if not len(members) or len(members) == len(rows):
                    continue
                bins, few = (table.column(i).take(pa.array(rows)).to_pylist() for i in (6, 7))
                bins = _bins(bins)
                theirs = bins[~asks[rows]]
                few = [{k for k in f if k < key[r]} for f, r in zip(few, rows, strict=True)]
                fews = [f for f, a in zip(few, asks[rows], strict=True) if not a]
                for i in np.flatnonzero(asks[rows]):
                    r = rows[i]
                    able = np.flatnonzero((comp[members] != comp[r]) & (n[members] <= reach[r]) & (reach[members] >= n[r]))
                    most = np.minimum(theirs[able], bins[i]).sum(axis=1, dtype=np.int64)
                    near = able[100 * most >= percent * (n[members[able]] + n[r] - most)]
                    hit = [j for j in near if few[i].isdisjoint(fews[j])]
                    a.append(np.full(len(hit), doc[r]))
                    b.append(doc[members[hit]])
            yield _pair_batch(np.concatenate(a), np.concatenate(b))

    return dealt.repartition("at").sortWithinPartitions("at").mapInArrow(meet, "a long, b long")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity, as a written table."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            na, nb = batch.column(2).to_numpy(), batch.column(4).to_numpy()
            most = np.minimum(*(_bins(batch.column(i).to_pylist()) for i in (3, 5))).sum(axis=1, dtype=np.int64)
            keep = pa.array(100 * most >= percent * (na + nb - most))
            yield batch.select([0, 1]).filter(keep)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last = [], (None, None)
            for a, ta, tb in zip(*(batch.column(i) for i in (0, 2, 3)), strict=True):
                if last[0] != a:
                    last = (a, shingle_set(ta.as_py(), size))
                x, y = last[1], shingle_set(tb.as_py(), size)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    info = lambda k: nodes.select(F.col("doc_id").alias(k), F.col("n").alias(f"n{k}"), F.col("bins").alias(f"bins{k}"))
    near = pairs.distinct().join(info("a"), "a").join(info("b"), "b").select("a", "b", "na", "binsa", "nb", "binsb")
    near = cut_lineage(near.mapInArrow(bounded, "a long, b long"))
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = cut_lineage(docs.join(broadcast_if_small(ids, 1_000_000), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    side = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text{k}"))
    full = near.join(side("b"), "b").join(side("a"), "a").select("a", "b", "texta", "textb")
    return cut_lineage(full.mapInArrow(exact, "a long, b long"))


def _classes(links: DataFrame) -> DataFrame:
    """id, comp: the smallest document reachable by links, for every linked document."""
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("id")).distinct(), links)


@in_text_batches
def similar_documents(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 75, frequent: int = 16
) -> DataFrame:
    """doc_id, n_shingles, component_id: one row per document.

    Documents link when their sets of `size`-word shingles have a Jaccard
    similarity of `percent` / 100 or more; component_id is the smallest doc_id
    reachable by links.  A document without words (or with null text) links
    with nothing, one with fewer than `size` words is one shingle.  Ids are
    whole numbers; a row without id is its own component (null).  Repeated rows
    of a document come out as often as they went in.  Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    slots = docs.sparkSession.sparkContext.broadcast(_repeated_slots(docs, size, frequent))
    signed = cut_lineage(_signatures(docs, size, percent, slots))
    slots.destroy()
    some = signed.filter("n > 0 AND doc_id IS NOT NULL")
    sets = cut_lineage(some.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")))
    firsts = some.join(sets, ["set_key", "doc_id"], "left_semi").dropDuplicates(["set_key", "doc_id"])
    firsts = cut_lineage(firsts.drop("set_key").withColumn("frequent", F.array_sort(F.array_distinct("frequent"))))
    nodes = firsts.select("doc_id", "n", "bins", F.slice("frequent", 1, _SKETCH).alias("few")).dropDuplicates(["doc_id"])

    links = _verified(_likely_pairs(firsts), nodes, docs, size, percent)
    found = broadcast_if_small(_classes(links).withColumnRenamed("id", "doc_id"), 1_000_000)
    named = firsts.join(found, "doc_id", "left").withColumn("comp", F.coalesce("comp", "doc_id"))

    rare = named.select(F.explode("rare").alias("key"), "doc_id", "n", "reach", "comp", F.get("rare", F.lit(0)).alias("first"))
    keys = cut_lineage(named.select(F.explode("frequent").alias("key"), "doc_id", "n", "reach", "comp"))
    tries = _rare_pairs(rare, frequent).unionByName(_open_pairs(keys, nodes, percent))
    labels = _classes(links.unionByName(_verified(tries, nodes, docs, size, percent)))

    classes = sets.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_key", "copies", F.coalesce("comp", "doc_id").alias("component_id")
    )
    found = join_counted(some.select("doc_id", "n", "set_key"), classes, "set_key", "copies")
    alone = signed.filter("n = 0 OR doc_id IS NULL").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)


def similar_documents_tables(spark: SparkSession, root: str) -> DataFrame:
    """similar_documents over the documents table."""
    return similar_documents(read_table(spark, root, "documents"))
