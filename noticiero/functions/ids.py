"""Chunk ids: `<article_id>_p<n>`.

An id is valid when splitting it on the literal '_p' gives exactly two parts,
both non-empty ASCII decimal digits whose value fits in a bigint.  Article id
and position are then real columns, so no later step parses strings again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chunk_id(article_id: Column, pos: Column) -> Column:
    return F.concat(article_id.cast("string"), F.lit("_p"), pos.cast("string"))


def parse_chunk_id(col: Column) -> Column:
    """struct(valid boolean, article_id bigint, pos int) for a chunk id column."""
    parts = F.split(col, "_p", -1)
    first = F.try_element_at(parts, F.lit(1))
    second = F.try_element_at(parts, F.lit(2))
    digits = r"^[0-9]+\z"
    valid = (
        (F.size(parts) == 2)
        & first.rlike(digits)
        & second.rlike(digits)
    )
    a = first.try_cast("bigint")
    p = second.try_cast("bigint")
    ok = F.coalesce(valid & a.isNotNull() & p.isNotNull(), F.lit(False))
    return F.struct(
        ok.alias("valid"),
        F.when(ok, a).alias("article_id"),
        F.when(ok, p.try_cast("int")).alias("pos"),
    )
