"""Shared inputs of the jobs: de-duplicated logs, topic subsets, parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.records import distinct_records
from recordflow.sources.records import LOG_TABLES, read_logs, read_records, table_path

# Instant used by the point-in-time jobs (address table as of, positions for time).
DEFAULT_INSTANT = "2026-03-16T00:00:00+00:00"


def logs(spark: SparkSession, base: str) -> DataFrame:
    """All rows of the three record logs, as delivered."""
    return read_logs(spark, base, LOG_TABLES)


def records(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record of the three logs: the position plus ``columns`` (all when None)."""
    return distinct_records(logs(spark, base), columns)


def topic_records(
    spark: SparkSession, base: str, table: str, *topics: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """De-duplicated records of one log, restricted to ``topics`` when given."""
    df = read_records(spark, table_path(base, table))
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return distinct_records(df, columns)
