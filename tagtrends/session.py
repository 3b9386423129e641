"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    On a cluster the folder must be configured, since lineage cut on one machine's disk would be
    lost with that machine. In local mode, when nothing is configured, a fresh scratch folder is
    created and registered.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; checkpoints need storage all executors reach")
    path = tempfile.mkdtemp(prefix="tagtrends-checkpoints-")
    sc.setCheckpointDir(path)
    return path


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a session setting for the duration of a ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


_ABSENT = ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")


def read_parquet_if_present(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        if schema is not None:
            df.inputFiles()
        return df
    except Exception as err:
        if any(marker in str(err) for marker in _ABSENT):
            return None
        raise
