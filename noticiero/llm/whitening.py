"""Embedding whitening from distinct vectors and their multiplicities.

Vectors are compared on a fixed-point grid.  Equal ones are grouped first, and
everything that follows works on each distinct vector once, with its number of
copies as its weight: the mean, the covariance (centred before multiplying, one
matrix product per batch) and the projection.  The results are then joined back
to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.operators.hot_keys import join_counted
from noticiero.session import cut_lineage
from noticiero.sources.tables import read_table

STEPS = 1024
COMPONENTS = 8

_COLUMNS = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
_LEAST_SHARE = 1e-10  # of the largest variance: below it, a component is rounding noise


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(table: DataFrame, vector: str, weight: str, term: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of term(vectors, weights), a matrix, over all batches of the table."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = term(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "row"])

    cells = table.select(vector, weight).mapInArrow(add, f"i int, row array<{kind}>").select("i", F.posexplode("row").alias("j", "value"))
    got = cells.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((got["i"].max() + 1, got["j"].max() + 1), dtype=np.int64 if kind == "bigint" else np.float64)
    out[got["i"], got["j"]] = got["value"]
    return out


def _covariance(table: DataFrame, vector: str, weight: str, mean: np.ndarray, n: int) -> np.ndarray:
    def product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * w[:, None]).T @ centred

    return _total(table, vector, weight, product, "double") / n


def _squared_distances(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n * x - sums)^2 of each row as a whole number; None where a 64-bit number can't hold it."""
    widest = n * (int(np.abs(x).max(initial=0)) + 1) + int(np.abs(sums).max(initial=0))
    if widest * widest * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(d) if d < 1 << 63 else None for d in exact]


def whiten_vectors(
    vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", steps: int = STEPS, components: int = COMPONENTS, copies: bool = True
) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained, identity_error: up to `components` rows per vector.

    An entry c counts as floor(steps * c).  Principal components are numbered
    from 1 by falling variance, with their largest loading positive; those
    without variance are left out, so equal vectors alone give no rows.

    n: vectors of the fit.  deviation: sum over the dimensions of (n * x - sum of
    the fit's x)^2, null if it exceeds a bigint.  whitened: the centred vector on the component,
    scaled to unit variance.  explained: the component's share of the variance.
    identity_error: how far the covariance of `whitened` is from the identity.

    With copies=False every distinct vector counts once in the fit.  Null
    vectors, and those with null, NaN or infinite entries, are left out, as are
    those of another length than most.  Repeated rows and null ids stay; other
    columns are ignored.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.filter(finite & (F.size(vector) > 0)).select(
        F.col(vec_id).alias("vec_id"), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)).alias("x")
    )
    distinct = cut_lineage(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    widths = distinct.groupBy(F.size("x").alias("width")).agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("kinds"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    empty = vectors.sparkSession.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {_COLUMNS}")
    if most is None:
        return empty
    fit = distinct.filter(F.size("x") == most["width"]).withColumn("weight", F.col("copies") if copies else F.lit(1).cast("bigint"))
    n = most["n"] if copies else most["kinds"]

    sums = _total(fit, "x", "weight", lambda x, w: w[None, :] @ x, "bigint")[0]
    mean = sums / n
    variances, axes = np.linalg.eigh(_covariance(fit, "x", "weight", mean, n))
    top = [i for i in np.argsort(-variances)[:components] if variances[i] > _LEAST_SHARE * variances.max()]
    if not top:
        return empty
    axes = axes[:, top] * np.sign(axes[np.abs(axes[:, top]).argmax(axis=0), top])
    scaled, shares = axes / np.sqrt(variances[top]), variances[top] / variances.sum()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                white = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
                deviation = pa.array(_squared_distances(x, n, sums), pa.int64())
                names = ["x", "copies", "weight", "deviation", "white"]
                yield pa.RecordBatch.from_arrays([*batch.columns, deviation, white], names)

    kinds = "x array<bigint>, copies bigint, weight bigint, deviation bigint, white array<double>"
    done = cut_lineage(fit.select("x", "copies", "weight").mapInArrow(whiten, kinds))
    middle = _total(done, "white", "weight", lambda z, w: w[None, :] @ z, "double")[0] / n
    error = np.abs(_covariance(done, "white", "weight", middle, n) - np.eye(len(top))).max()

    joined = join_counted(rows, done.select("x", "copies", "deviation", "white"), "x", "copies")
    each = joined.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares.tolist()), "at").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings_tables(spark: SparkSession, root: str) -> DataFrame:
    """whiten_vectors over the embeddings table."""
    return whiten_vectors(read_table(spark, root, "embeddings"))
