"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, keyed: DataFrame, key: str | list[str], count: str, parts: int = 1000) -> DataFrame:
    """Inner join of rows with keyed (one row per key), whose column `count` has the rows of each key.

    At most `parts` keys can hold 1/parts of all rows each.  These are
    broadcast, so their rows stay where they are; the others are shuffled.
    """
    total = keyed.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    hot = F.col(count) * parts > total
    large = F.broadcast(keyed.filter(hot))
    few = rows.join(large, key)
    many = rows.join(F.broadcast(keyed.filter(hot).select(key)), key, "left_anti").join(keyed.filter(~hot), key)
    return few.unionByName(many)
