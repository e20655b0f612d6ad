"""Record-level operators: de-duplication, filters, projections, fan-in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import longer_than
from recordflow.schema import POSITION, RECORD_COLUMNS


def distinct_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per position (topic, partition, offset), with the position and ``columns``.

    Repeated deliveries are exact copies, so de-duplicating whole rows keeps
    one row per position. Only the position and ``columns`` (all record
    columns when None) are read and compared, so a job that does not need
    the value never reads it. The aggregation is hash-based, drops copies
    map-side first, and its shuffle is keyed by the position, which spreads
    hot keys and hot partitions evenly.
    """
    keep = list(df.columns) if columns is None else POSITION + [c for c in columns if c not in POSITION]
    return df.select(*keep).distinct()


def content_hashes(*columns: str) -> list[Column]:
    """Two independent 64-bit hashes (``_hash_1``, ``_hash_2``) of a row's ``columns``, to compare texts by number.

    Spark's hashes pass over NULLs, so which columns are NULL is hashed as well.
    """
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *nulls, *columns).alias(f"_hash_{seed}") for seed in (1, 2)]


def with_deliveries(df: DataFrame) -> DataFrame:
    """One row per position with ``deliveries``, the number of rows delivered for it.

    Repeated deliveries of a position are exact copies, so grouping by every
    record column groups by position. Grouping keys, unlike picking one
    string per group, let Spark aggregate by hash (map-side first) instead
    of sorting every row.
    """
    return df.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("deliveries")).select(
        *RECORD_COLUMNS, "deliveries"
    )


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the records for which ``predicate`` is true; NULL counts as false."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def long_values(df: DataFrame, units: int = 5) -> DataFrame:
    """Records whose value has more than ``units`` UTF-16 code units."""
    return df.where(longer_than(F.col("value"), units))


def project_values(df: DataFrame) -> DataFrame:
    """Only the value of each record, as a string."""
    return df.select(F.col("value").cast("string").alias("value"))


def retopic(df: DataFrame, topic: str) -> DataFrame:
    """The same records addressed to ``topic``, keys and positions unchanged."""
    return df.withColumn("topic", F.lit(topic))


def merge(*frames: DataFrame) -> DataFrame:
    """Fan-in: all rows of all inputs, duplicates kept (UNION ALL by column name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def to_records(
    df: DataFrame,
    topic: Column | str,
    value: Column,
    key: Column | None = None,
    timestamp: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build records from any table: key (NULL when not given), value and topic, beside the columns to ``keep``."""
    return df.select(
        *keep,
        (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
        value.cast("string").alias("value"),
        (F.lit(topic) if isinstance(topic, str) else topic).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp").alias("timestamp"),
    )


def records_for_key(df: DataFrame, key: str) -> DataFrame:
    """Every record whose key equals ``key`` exactly, one row per position."""
    return distinct_records(df.where(F.col("key") == F.lit(key)))
