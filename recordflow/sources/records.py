"""Read record logs and the tables around them.

Every reader declares its schema instead of inferring one. For Parquet the
file footers are checked first, so input whose columns or types differ from
the declared schema fails before any data is read.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.schema import (
    CATALOG_SCHEMA,
    COMMIT_SCHEMA,
    OUTBOX_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    SNAPSHOT_SCHEMA,
    SOURCE_POSITION_SCHEMA,
)
from recordflow.sinks.tables import is_folder

# The three record logs: general topics, the order stream and the address changelogs.
LOG_TABLES = ("topic_log", "order_log", "address_log")


class SchemaMismatch(ValueError):
    """Input columns or types differ from the declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(n for n in set(want) & set(have) if want[n] != have[n])
        raise SchemaMismatch(
            f"{where}: schema differs from the declared one "
            f"(missing {missing}, unexpected {extra}, other types {wrong})"
        )


def read_declared(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Batch-read one or more paths in one scan with ``schema``; for Parquet, fail on a schema mismatch."""
    reader = spark.read.format(fmt).options(**options)
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "parquet":
        for path in paths:
            _check_schema(reader.load(path).schema, schema, path)
    return reader.schema(schema).load(paths)


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    fmt: str = "parquet",
    topics: Iterable[str] | None = None,
    partitions: Iterable[int] | None = None,
    **options: str,
) -> DataFrame:
    """Read one or more record logs as one DataFrame of the record schema.

    ``topics`` and ``partitions`` restrict the scan; both become filters that
    Spark pushes into the Parquet reader (and prunes by directory when the
    log is written partitioned by topic and partition).
    """
    df = read_declared(spark, paths, RECORD_SCHEMA, fmt, **options).select(*RECORD_COLUMNS)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    if partitions is not None:
        df = df.where(F.col("partition").isin([int(p) for p in partitions]))
    return df


def read_record_stream(
    spark: SparkSession, path: str, *, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read a record log as a stream with the declared record schema.

    ``path`` may be a directory of files or one file; for a file, its folder
    is watched with a filter on the file's name.
    """
    reader = spark.readStream.format(fmt).schema(RECORD_SCHEMA).options(**options)
    if fmt == "parquet" and path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        _check_schema(spark.read.parquet(path).schema, RECORD_SCHEMA, path)
        return reader.option("pathGlobFilter", name).load(folder).select(*RECORD_COLUMNS)
    return reader.load(path).select(*RECORD_COLUMNS)


def read_stream_table(
    spark: SparkSession, path: str, schema: T.StructType, **options: str
) -> DataFrame:
    """Read any Parquet table as a stream with a declared schema."""
    reader = spark.readStream.format("parquet").schema(schema).options(**options)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        _check_schema(spark.read.parquet(path).schema, schema, path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_logs(spark: SparkSession, base: str, tables: Sequence[str] = LOG_TABLES) -> DataFrame:
    """All rows of the named record logs under ``base``, as delivered."""
    return read_records(spark, [table_path(base, t) for t in tables])


def read_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_declared(spark, table_path(base, "file_snapshots"), SNAPSHOT_SCHEMA)


def read_source_positions(spark: SparkSession, base: str) -> DataFrame:
    return read_declared(spark, table_path(base, "source_positions"), SOURCE_POSITION_SCHEMA)


def read_commits(spark: SparkSession, base: str) -> DataFrame:
    return read_declared(spark, table_path(base, "group_commits"), COMMIT_SCHEMA)


def read_outbox(spark: SparkSession, base: str) -> DataFrame:
    return read_declared(spark, table_path(base, "outbox"), OUTBOX_SCHEMA)


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_declared(spark, table_path(base, "topic_catalog"), CATALOG_SCHEMA)


def timestamp_literal(iso_utc: str) -> Column:
    """A TIMESTAMP literal for an ISO instant in UTC, whatever the session time zone."""
    from datetime import datetime, timedelta, timezone

    moment = datetime.fromisoformat(iso_utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
