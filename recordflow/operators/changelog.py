"""Changelogs read as tables: latest value per key, compaction, history, as-of state.

A changelog topic is a stream of upserts by key; a NULL value deletes the key
(a tombstone) and a later value brings it back. The latest row of a key is
its row with the highest offset. Offsets only order rows of one partition,
so when a key's rows lie in several partitions the latest is the greatest by
(timestamp, partition, offset) instead.

All reductions here are aggregations with partial (map-side) aggregation, so
a hot key is reduced on every executor before anything is shuffled. Deletes
are dropped only *after* the latest row is chosen; dropping them first
would bring deleted keys back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordered import (
    ADAPTIVE_BUCKET,
    bucketed_scan,
    number_bucket,
    with_adaptive_time_bucket,
)
from recordflow.operators.records import distinct_records
from recordflow.operators.sizing import broadcast_if_small

DAY_MICROS = 86_400 * 1_000_000


def _pick(field: str) -> Column:
    """The by-offset winner's field when a key stays in one partition, else the by-time one's."""
    return F.when(F.col("_lo") == F.col("_hi"), F.col(f"_by_offset.{field}")).otherwise(
        F.col(f"_by_time.{field}")
    )


def latest_rows(df: DataFrame, group: tuple[str, ...] = ("topic", "key")) -> DataFrame:
    """The latest row of every key of each changelog topic, deletes included.

    Returns ``group`` columns plus key-less record columns value, timestamp,
    partition, offset (and topic/key when not grouped on). NULL keys are
    ignored; repeated deliveries do not matter to a maximum.
    """
    keyed = df.where(F.col("key").isNotNull())
    fields = ["value", "timestamp", "partition", "offset"]
    agg = keyed.groupBy(*group).agg(
        F.max(F.struct("offset", "partition", "timestamp", "value")).alias("_by_offset"),
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("_by_time"),
        F.min("partition").alias("_lo"),
        F.max("partition").alias("_hi"),
    )
    return agg.select(*group, *[_pick(f).alias(f) for f in fields])


def latest_by_key(df: DataFrame) -> DataFrame:
    """Current table of each changelog topic: one row per live (topic, key).

    Columns: topic, key, value, timestamp, partition, offset.
    """
    return latest_rows(df).where(F.col("value").isNotNull()).select(
        "topic", "key", "value", "timestamp", "partition", "offset"
    )


def compact(df: DataFrame) -> DataFrame:
    """Log compaction: the latest record of every (topic, key), tombstones kept."""
    return latest_rows(df).select("key", "value", "topic", "partition", "offset", "timestamp")


def table_as_of(df: DataFrame, instant: Column) -> DataFrame:
    """The table as it stood at ``instant``: per key, the greatest row by
    (timestamp, partition, offset) among rows at or before it, deletes dropped.

    Columns: topic, key, value, timestamp, partition, offset.
    """
    keyed = df.where(F.col("key").isNotNull() & (F.col("timestamp") <= instant))
    agg = keyed.groupBy("topic", "key").agg(
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("_row")
    )
    return agg.select(
        "topic",
        "key",
        F.col("_row.value").alias("value"),
        F.col("_row.timestamp").alias("timestamp"),
        F.col("_row.partition").alias("partition"),
        F.col("_row.offset").alias("offset"),
    ).where(F.col("value").isNotNull())


def history(
    df: DataFrame, bucket_micros: int = DAY_MICROS, *, offset_bucket: int = 1_000_000, slice_rows: int = 2_000_000
) -> DataFrame:
    """Version history of every key: rank, value, valid_from and valid_to.

    A key's rows are ordered by offset, or by (timestamp, partition, offset)
    when they lie in several partitions. valid_to is the next version's
    timestamp (NULL for the last); late timestamps are kept as they are.

    Keys confined to one partition are scanned in offset order, bucketed by
    offset ranges; the others in time order, bucketed by time slices that
    are cut finer where a key has more than ``slice_rows`` rows in one.
    Either way a key with very many versions is split over many tasks.
    """
    rows = distinct_records(df.where(F.col("key").isNotNull()))
    # Keys whose rows span partitions are usually few: their list is written
    # once, measured, and broadcast when small, so splitting the rows by it
    # moves no row; a large list is joined by shuffle instead.
    keyed_rows = df.where(F.col("key").isNotNull())
    spread = keyed_rows.groupBy("topic", "key").agg(F.min("partition").alias("_lo"), F.max("partition").alias("_hi"))
    multi_keys = broadcast_if_small(
        spread.where(F.col("_lo") != F.col("_hi")).select("topic", "key"), materialize=True
    )
    single = rows.join(multi_keys, ["topic", "key"], "left_anti")
    multi = rows.join(multi_keys, ["topic", "key"], "left_semi")
    nxt = {"valid_to": F.col("timestamp")}
    by_offset = bucketed_scan(
        single,
        ["topic", "key"],
        ["offset"],
        number_bucket(F.col("offset"), offset_bucket),
        rank="version",
        next_value=nxt,
    )
    multi = with_adaptive_time_bucket(
        multi, ["topic", "key"], F.col("timestamp"), coarse_micros=bucket_micros, max_rows=slice_rows
    )
    by_time = bucketed_scan(
        multi,
        ["topic", "key"],
        ["timestamp", "partition", "offset"],
        F.col(ADAPTIVE_BUCKET),
        rank="version",
        next_value=nxt,
    )
    cols = [
        "topic",
        "key",
        F.col("version").cast("int").alias("version"),
        "value",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        "offset",
    ]
    return by_offset.select(*cols).unionByName(by_time.select(*cols))
