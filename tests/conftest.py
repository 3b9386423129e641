"""Shared fixtures: one local Spark session and access to the sample tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tagtrends-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tagtrends-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="tagtrends-test-")


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys, beside the samples."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
