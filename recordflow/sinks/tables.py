"""Table writers."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


VERSION = "version"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, in whatever store it lies."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def completed_runs(spark: SparkSession, path: str) -> dict[str, int]:
    """The folders under ``path`` that hold a completed write, with its time in microseconds."""
    fs, hpath = _fs_path(spark, path)
    found = {}
    for name in folder_names(spark, path):
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, f"{name}/_SUCCESS")
        if fs.exists(marker):
            found[name] = fs.getFileStatus(marker).getModificationTime() * 1000
    return found


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write has left its success marker in ``path``."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``path``; return its folder.

    Every call writes a new folder ``path/version=<time>-<id>``, and the
    newest complete one is the table (``current_version``). Earlier versions
    stay where they are: nothing under ``path`` is removed, so a reader of
    the previous version is never cut off and expiring old versions is left
    to the owner of ``path``.
    """
    stamp = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path.rstrip('/')}/{VERSION}={stamp}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the table at ``path``, or None."""
    for name in sorted(folder_names(spark, path), reverse=True):
        folder = f"{path.rstrip('/')}/{name}"
        if name.startswith(f"{VERSION}=") and is_committed(spark, folder):
            return folder
    return None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None when there is none."""
    folder = current_version(spark, path)
    return None if folder is None else spark.read.parquet(folder)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add ``df`` as new Parquet files under ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all completed runs under ``path``, or None when there are none.

    What a run left behind that stopped while writing does not count.
    """
    runs = completed_runs(spark, path)
    return spark.read.parquet(*(f"{path.rstrip('/')}/{name}" for name in sorted(runs))) if runs else None


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None
