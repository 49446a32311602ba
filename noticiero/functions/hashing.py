"""Hashed bag-of-words embedding.

For every token occurrence: h = md5 of the token as lower-case hex; bucket =
(first 8 hex digits as unsigned int) mod dim; sign = +1 when the 9th hex digit
is even, else -1.  Signs are summed per bucket and the vector is scaled to unit
Euclidean length; a text without tokens gives all zeros.

A text is embedded where it lies, row by row: nothing is shuffled, and a task
hashes a token that it meets again only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticiero.functions.text import spaced_tokens

DEFAULT_DIM = 256


def token_hash_value(token: Column) -> Column:
    """The first 9 hex digits of md5(token) as a number (md5 is computed once)."""
    return F.conv(F.substring(F.md5(token), 1, 9), 16, 10).cast("bigint")


def token_bucket(token: Column, dim: int = DEFAULT_DIM) -> Column:
    """(first 8 hex digits of md5) mod dim."""
    return bucket_of(token_hash_value(token), dim)


def token_sign(token: Column) -> Column:
    """+1 when the 9th hex digit of md5 is even, else -1."""
    return sign_of(token_hash_value(token))


def bucket_of(value9: Column, dim: int = DEFAULT_DIM) -> Column:
    return F.pmod(F.shiftright(value9, 4), F.lit(dim)).cast("int")


def sign_of(value9: Column) -> Column:
    return F.when(value9.bitwiseAND(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(-1))


def l2_norm(arr: Column) -> Column:
    return F.sqrt(F.aggregate(arr, F.lit(0.0).cast("double"), lambda a, x: a + x.cast("double") * x.cast("double")))


def l2_normalized(arr: Column) -> Column:
    """Scale an array to unit length with the norm in double; zero stays zero.

    `arr` should be a plain column reference: the norm is evaluated inside the
    element lambda, so an expensive expression would be recomputed per element.
    Use `with_l2_normalized` for computed arrays.
    """
    norm = l2_norm(arr)
    return F.when(norm > 0, F.transform(arr, lambda x: (x.cast("double") / norm).cast("float"))).otherwise(
        F.transform(arr, lambda x: F.lit(0.0).cast("float"))
    )


def with_l2_normalized(df: DataFrame, arr_col: str, out_col: str) -> DataFrame:
    """df + out_col = arr_col scaled to unit length, the norm computed once per row."""
    normed = df.withColumn("_norm", l2_norm(F.col(arr_col)))
    scaled = F.when(
        F.col("_norm") > 0, F.transform(F.col(arr_col), lambda x: (x.cast("double") / F.col("_norm")).cast("float"))
    ).otherwise(F.transform(F.col(arr_col), lambda x: F.lit(0.0).cast("float")))
    return normed.withColumn(out_col, scaled).drop("_norm")


@lru_cache(maxsize=1 << 18)
def _hash_value(token: str) -> int:
    """token_hash_value of a plain string."""
    return int(md5(token.encode()).hexdigest()[:9], 16)


def hashed_embedding(df: DataFrame, id_cols: Sequence[str], text_col: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per input row: id_cols + `embedding ARRAY<FLOAT>` of width dim."""

    @F.pandas_udf("array<float>")
    def embedded(texts: pd.Series) -> pd.Series:
        dense = np.zeros((len(texts), dim))
        for row, text in zip(dense, texts, strict=True):
            values = np.fromiter(map(_hash_value, text.split()), np.int64)
            row += np.bincount((values >> 4) % dim, 1 - 2 * (values & 1), dim)
        norm = np.sqrt((dense * dense).sum(axis=1, keepdims=True))
        return pd.Series(list((dense / np.where(norm > 0, norm, 1.0)).astype(np.float32)), dtype=object)

    return df.select(*id_cols, embedded(spaced_tokens(F.col(text_col))).alias("embedding"))


def hashed_embedding_of_literal(spark, text: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """The embedding of one free text (for a search query), as a one-row DataFrame."""
    one = spark.createDataFrame([(0, text)], "_qid int, _text string")
    return hashed_embedding(one, ["_qid"], "_text", dim).select("embedding")
