"""Dense 1-based numbering of rows in a total order, without a one-task window.

The rows are range-partitioned on the order columns and sorted inside each
partition, so a row's number is its index in the partition plus the sizes of
the earlier partitions.  Those sizes form a table with one row per partition
(bounded by the partition count, never by the data), which is broadcast.  The
sorted rows are checkpointed so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticiero.session import cut_lineage

_LOCAL_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    out_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """df plus `out_col` = start, start+1, ... following `order` (a total order)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(out_col, (F.col("_off") + local + F.lit(start)).cast("bigint")).drop(
        "_part", "_off", "_mid"
    )
