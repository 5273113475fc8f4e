"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(app: str = "tracktally", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for development and tests.

    On a cluster use the session the platform provides; this helper sets
    only what local runs need. A checkpoint folder is set only when none is
    configured.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    work_root(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written stage tables and job outputs.

    This is the checkpoint folder the cluster configures
    (``spark.checkpoint.dir``). Only when none is configured, as in local
    runs and tests, a fresh local folder is created and set as the
    checkpoint folder. On a cluster a missing setting is an error, since
    executors would not see each other's files.
    """
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.partition("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tracktally-work-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


@contextmanager
def text_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs run inside send at most this many rows at a time to Python.

    Spark's default of 10,000 rows suits numbers. As many texts are tens of
    megabytes, held several times over by every running task. A smaller
    setting of the session stays, and the session's own comes back at the end.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of one job over one delivery, under :func:`work_root`.

    The delivery folder's base name keeps outputs of different deliveries
    apart.
    """
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{work_root(spark)}/tracktally/{job}/{name}"
