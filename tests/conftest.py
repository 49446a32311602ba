"""Shared fixtures: one local Spark session and the folder of landed test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    here = Path(__file__).resolve().parent
    # Python workers import the library and the test helpers from these folders
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in [str(here.parent), str(here), os.environ.get("PYTHONPATH", "")] if p
    )
    session = (
        SparkSession.builder.master("local[*]")
        .appName("noticiero-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.executorEnv.PYTHONPATH", os.environ["PYTHONPATH"])
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # tests have no cluster setting, so they name their own checkpoint folder
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="noticiero-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> Path:
    return tmp_path
