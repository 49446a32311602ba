"""Tables that are replaced together.

A release writes all its tables into a new folder.  One row appended to the
manifest then makes it the current one, so readers see either the old tables or
the new ones, and a load stopped half way changes nothing.  Old releases stay
until the store's owner removes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.sources.sinks import path_exists, write_table

MANIFEST = "manifest"


def current_release(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """Number and folder of the current release; (0, None) before the first one."""
    path = os.path.join(store, MANIFEST)
    last = spark.read.parquet(path).agg(F.max(F.struct("release", "folder")).alias("x")).first()["x"] if path_exists(spark, path) else None
    return (last["release"], last["folder"]) if last else (0, None)


def release_table(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """A table of the current release, or None before the first one."""
    _, folder = current_release(spark, store)
    return None if folder is None else spark.read.parquet(os.path.join(store, folder, name))


def publish(
    spark: SparkSession, store: str, tables: dict[str, DataFrame], check: Callable[[dict[str, DataFrame]], None] | None = None
) -> dict[str, DataFrame]:
    """Write the tables, run check on what was written, and make them the current release.

    check raises an error to keep the old release.
    """
    number, _ = current_release(spark, store)
    folder = os.path.join("releases", uuid.uuid4().hex)
    written = {}
    for name, table in tables.items():
        path = os.path.join(store, folder, name)
        write_table(table, path, "errorifexists")
        written[name] = spark.read.parquet(path)
    if check:
        check(written)
    row = spark.createDataFrame([(number + 1, folder)], "release bigint, folder string").withColumn("published_ts", F.current_timestamp())
    write_table(row.coalesce(1), os.path.join(store, MANIFEST), "append")
    return written
