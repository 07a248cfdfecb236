"""Spark session helpers and the shared working folder.

Jobs that persist tables (checkpoints of iterative plans, written comment tables, saved
models, streaming checkpoints) put them under the folder named by the session setting
``spark.checkpoint.dir``: on a cluster this must be shared storage that every executor
can reach. When the setting is missing and Spark runs in local mode, a fresh scratch
folder is created for the session; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "threadlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC time, AQE with skew-join
    splitting and partition coalescing, Arrow transfer, RocksDB stream state, and no web
    UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        # Streams keep one state entry per comment id or history item; RocksDB holds such
        # state off the JVM heap, with snapshots in the checkpoint.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and persisted tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint folder).
    Only in local mode, when neither is set, a new scratch folder is made and registered
    as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        # The context stores a per-application sub-folder; its parent is the setting.
        return configured or os.path.dirname(current.get().rstrip("/"))
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors")
    local = tempfile.mkdtemp(prefix="threadlens-")
    sc.setCheckpointDir(local)
    return local


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query made within as soon as it has run. Otherwise
    they stay until the driver collects garbage, and those of a job with many steps add up.
    For steps that run each of their DataFrames once: a second run has to shuffle again."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder, optionally made unique for this run."""
    base = checkpoint_dir(spark)
    segments = ["threadlens", *parts]
    if unique:
        segments.append(uuid.uuid4().hex)
    return "/".join([base.rstrip("/"), *segments])


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same from whatever folder a job is started."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.isAbsolute() and hpath.toUri().getScheme():
        return str(hpath.toString())
    return str(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString())


def folder_state(spark: SparkSession, path: str) -> str:
    """Size, number of files and time of change of a file or folder; another text once its
    content has changed. Empty if there is none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return ""
    content = fs.getContentSummary(hpath)
    return f"{content.getLength()}-{content.getFileCount()}-{fs.getFileStatus(hpath).getModificationTime()}"


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in ascending order; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
