"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "railcast", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs that cut lineage or keep state write below this folder, so their
    data survives the loss of any executor.  It is ``spark.checkpoint.dir``
    (or the context's checkpoint folder) when the session names one; otherwise a folder below the session's
    warehouse location (shared storage on a cluster) is registered as the
    checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_railcast_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


class _Written(threading.local):
    """Folders that ``stored`` has written in this thread since they were last taken."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_written = _Written()


def _in_storage(spark: SparkSession, path: str):
    """A path and its file system, wherever the shared folder lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a dataset is a folder of files, in any store that Spark reads."""
    folder, files = _in_storage(spark, path)
    return files.getFileStatus(folder).isDirectory()


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame that several steps read to the shared folder, and read it back.

    This cuts its lineage: a lost executor costs no recomputation.  The files go
    when the application ends, so published results need a place of their own.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.option("compression", "zstd").parquet(path)
    folder, files = _in_storage(spark, path)
    files.deleteOnExit(folder)
    _written.paths.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def take_written() -> list[str]:
    """The folders that ``stored`` wrote in this thread since the last call."""
    paths, _written.paths = _written.paths, []
    return paths


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that this run has written below the shared folder, once nothing reads them any more."""
    for path in paths:
        folder, files = _in_storage(spark, path)
        files.delete(folder, True)
