"""Spark session set-up and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or report tables put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on storage every executor can reach; a machine-local
temporary folder is only acceptable when Spark runs in local mode.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "listingscope", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for the listing jobs.

    Timestamps are read and windowed in UTC, adaptive execution re-plans
    joins and shuffle widths from runtime sizes, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir``.  Only when that is unset and Spark
    runs in local mode is a fresh local folder made and registered, so that
    tests and single-machine runs work without set-up.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder that "
                "every executor can reach")
        path = tempfile.mkdtemp(prefix="listingscope-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's folder.
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def _located(spark: SparkSession, path: str):
    """The path's file system and the path as that takes it, on any storage Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    storage, target = _located(spark, path)
    return storage.exists(target)


def make_dir(spark: SparkSession, path: str) -> str:
    """The folder, made with its parents where missing."""
    storage, target = _located(spark, path)
    storage.mkdirs(target)
    return path


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    storage, target = _located(spark, path)
    return [entry.getPath().getName() for entry in storage.listStatus(target)] if storage.exists(target) else []


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the running job made itself."""
    storage, target = _located(spark, path)
    storage.delete(target, True)


def move_made(spark: SparkSession, path: str, target: str, modified_ms: int) -> None:
    """Give a file that the running job made its modification time, then its place."""
    storage, source = _located(spark, path)
    place = _located(spark, target)[1]
    storage.mkdirs(place.getParent())
    storage.setTimes(source, modified_ms, -1)
    if not storage.rename(source, place):
        raise OSError(f"cannot move {path} to {target}")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return make_dir(spark, f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextlib.contextmanager
def bounded_listing(spark: SparkSession) -> Iterator[None]:
    """List many folders with one task per core rather than one per folder.

    Reading a table written as thousands of partition folders (one per
    page, one per batch) lists them with a Spark job; by default it starts
    a task per folder, which costs more than the listing itself.  The
    folders are listed when the DataFrame is created, so this only needs to
    hold around ``spark.read``.
    """
    before = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, before)
