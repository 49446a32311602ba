"""Loading the landed tables by name, with a clear failure for a missing input.

Each stage names the tables it reads.  A missing table stops the stage before
any Spark job starts, with a message naming the missing input.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from noticiero.session import ship_package_locally


class MissingInputError(FileNotFoundError):
    """A stage input (table or folder) does not exist."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table `<root>/<name>.parquet`.

    Raises MissingInputError naming the table when it is absent.  Spark resolves
    the path while building the DataFrame, so this happens before any job runs.
    """
    ship_package_locally(spark)
    path = table_path(root, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"missing stage input '{name}': {path} does not exist") from exc
        raise


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several inputs, checking all of them before returning any."""
    return [read_table(spark, root, n) for n in names]
