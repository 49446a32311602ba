"""Session helpers: a local session for tests and tools, and checkpoint access."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "noticiero", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[int] = set()

# How much text a Python task gets at once in jobs that hold several numbers for each of its words.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH = "8m"


def ship_package_locally(spark: SparkSession) -> None:
    """In a local session, make this package importable by the Python workers.

    Executors of a cluster get the package the usual way (--py-files or an
    installed wheel).  A local session started from a script that only put the
    package on sys.path would leave its workers unable to unpickle pandas
    functions, so the package folder is zipped once per session and added with
    addPyFile.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or id(sc) in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="noticiero-code-")) / "noticiero.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(package.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, Path(package.name) / f.relative_to(package))
    sc.addPyFile(str(target))
    _SHIPPED.add(id(sc))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir).

    Iterative jobs cut their lineage there.  The folder must be on storage that
    every executor can reach; the library never picks one on its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder serves every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="noticiero-ckpt-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a folder shared by all executors before running iterative jobs"
    )


def write_checkpoint_table(df: DataFrame, *partition_by: str) -> str:
    """Write df as a Parquet table in a new folder of the shared checkpoint folder; return its path."""
    path = os.path.join(checkpoint_dir(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write df as a Parquet table in the shared checkpoint folder and read it back.

    The plan runs once; the returned DataFrame starts from the written files, so
    its lineage is short and a lost executor re-reads them instead of
    recomputing earlier rounds.
    """
    return df.sparkSession.read.parquet(write_checkpoint_table(df))


def in_text_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """job(df, ...) with Arrow batches of bounded size for all that it runs before it returns.

    By default a batch has 10,000 rows, however long their texts are.  A size
    that the session sets itself is kept.
    """

    @wraps(job)
    def run(df: DataFrame, *args: object, **settings: object) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(BATCH_SETTING, None) is not None:
            return job(df, *args, **settings)
        conf.set(BATCH_SETTING, TEXT_BATCH)
        try:
            return job(df, *args, **settings)
        finally:
            conf.unset(BATCH_SETTING)

    return run
