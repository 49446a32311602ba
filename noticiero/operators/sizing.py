"""Broadcast a join side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Configuration tables (feed lists) broadcast below this many rows.
SMALL_TABLE_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """df with a broadcast hint when it has at most max_rows rows, else df unchanged.

    Above the bound the join falls back to a shuffle join chosen by the planner.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
