"""Streaming jobs over the tables of a folder, run until the input is consumed.

Each function starts its streaming query (or queries) with the
``availableNow`` trigger, waits for it, and returns what the job wrote.
``target`` holds the job's output, state and checkpoints; running the same
function again with the same ``target`` after more input has arrived
continues where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import work_dir
from recordflow.operators.processing import RecordProcessor
from recordflow.schema import RECORD_COLUMNS, SNAPSHOT_SCHEMA
from recordflow.sources.records import (
    LOG_TABLES,
    read_record_stream,
    read_records,
    read_source_positions,
    read_stream_table,
    table_path,
)
from recordflow.streaming import jobs
from recordflow.streaming.runner import BATCH, read_batches, run_to_end


def _log_stream(spark: SparkSession, base: str, table: str, **options: str) -> DataFrame:
    return read_record_stream(spark, table_path(base, table), **options)


def _all_logs_stream(spark: SparkSession, base: str, **options: str) -> DataFrame:
    streams = [_log_stream(spark, base, t, **options) for t in LOG_TABLES]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _without_batch(df: DataFrame) -> DataFrame:
    return df.drop(BATCH)


def stream_log_copy_job(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Stream stream_log into stream_log_copy, keeping values longer than five UTF-16 units."""
    target = target or work_dir(spark, "stream_log_copy")
    run_to_end(jobs.start_filter_copy(_log_stream(spark, base, "topic_log", **options),
                                      f"{target}/topic", f"{target}/checkpoint"))
    return spark.read.parquet(f"{target}/topic").select(*RECORD_COLUMNS)


class LengthFilter(RecordProcessor):
    """The record processor of the filter job: forwards records whose value has more than five UTF-16 units."""

    def __init__(self, units: int = 5):
        self.units = units

    def process(self, key, value):
        if value is not None and len(value.encode("utf-16-be")) // 2 > self.units:
            yield key, value


def stream_log_filter_job(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Run the length-filter record processor over stream_log into stream_log_filter."""
    target = target or work_dir(spark, "stream_log_filter")
    run_to_end(jobs.start_processor(_log_stream(spark, base, "topic_log", **options), LengthFilter,
                                    f"{target}/topic", f"{target}/checkpoint"))
    return spark.read.parquet(f"{target}/topic").select(*RECORD_COLUMNS)


def stream_dedupe_records(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Pass every record of the live logs on exactly once."""
    target = target or work_dir(spark, "stream_dedupe")
    run_to_end(jobs.start_dedupe(_all_logs_stream(spark, base, **options), f"{target}/records", f"{target}/checkpoint"))
    return spark.read.parquet(f"{target}/records").select(*RECORD_COLUMNS)


def stream_partition_counts(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Running per-partition figures of the live logs."""
    target = target or work_dir(spark, "stream_partition_counts")
    run_to_end(jobs.start_partition_counts(_all_logs_stream(spark, base, **options), f"{target}/updates",
                                           f"{target}/checkpoint"))
    return jobs.partition_counts_table(spark, f"{target}/updates")


def address_table_stream(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """The current address table, maintained from the address changelog stream."""
    target = target or work_dir(spark, "address_table")
    run_to_end(jobs.start_table_updates(_log_stream(spark, base, "address_log", **options), f"{target}/changes",
                                        f"{target}/checkpoint"))
    return jobs.current_table(spark, f"{target}/changes")


def stream_file_sink(spark: SparkSession, base: str, target: str | None = None, topic: str = "test",
                     **options: str) -> DataFrame:
    """Export new records of ``topic`` as text files as they arrive."""
    target = target or work_dir(spark, "stream_file_sink")
    stream = _log_stream(spark, base, "topic_log", **options).where(F.col("topic") == topic)
    run_to_end(jobs.start_text_export(stream, f"{target}/out", f"{target}/checkpoint"))
    return _without_batch(read_batches(spark, f"{target}/out/written"))


def stream_file_source(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Turn each newly observed file read into records for the lines past its position."""
    target = target or work_dir(spark, "stream_file_source")
    snapshots = read_stream_table(spark, table_path(base, "file_snapshots"), SNAPSHOT_SCHEMA, **options)
    run_to_end(jobs.start_line_source(snapshots, read_source_positions(spark, base), f"{target}/out",
                                      f"{target}/checkpoint"))
    return _without_batch(read_batches(spark, f"{target}/out/lines"))


def _order_streams(spark: SparkSession, base: str, topic: str, **options: str) -> tuple[DataFrame, DataFrame]:
    orders = _log_stream(spark, base, "order_log", **options)
    addresses = _log_stream(spark, base, "address_log", **options).where(F.col("topic") == topic)
    return orders, addresses


def _start_table_join(spark, base, root, live, output=None, **options):
    orders, addresses = _order_streams(spark, base, "address", **options)
    return jobs.start_table_join(orders, addresses, root, f"{root}/checkpoint", live=live, output=output)


def _start_global_join(spark, base, root, output=None, **options):
    def load_table() -> DataFrame:
        rows = read_records(spark, table_path(base, "address_log"))
        return rows.where((F.col("topic") == "address_v2") & F.col("key").isNotNull())

    return jobs.start_global_join(_log_stream(spark, base, "order_log", **options), load_table, root,
                                  f"{root}/checkpoint", output=output)


def order_join_table_job(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Orders joined to the address each customer had at the order's time, on live streams."""
    target = target or work_dir(spark, "order_join_table")
    run_to_end(_start_table_join(spark, base, target, live=False, **options))
    return _without_batch(read_batches(spark, f"{target}/order_join"))


def order_join_table_live_arrival(spark: SparkSession, base: str, target: str | None = None,
                                  **options: str) -> DataFrame:
    """The as-of order join where each order meets the address state at its arrival."""
    target = target or work_dir(spark, "order_join_live")
    run_to_end(_start_table_join(spark, base, target, live=True, **options))
    return _without_batch(read_batches(spark, f"{target}/order_join"))


def order_join_global_job(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Orders joined to their customer's current address_v2 value, the table reloaded per batch."""
    target = target or work_dir(spark, "order_join_global")
    run_to_end(_start_global_join(spark, base, target, **options))
    return _without_batch(read_batches(spark, f"{target}/order_join"))


def order_join_fan_in_job(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Both order joins running together into one order_join target, each with its own checkpoint."""
    target = target or work_dir(spark, "order_join_fan_in")
    outputs = [f"{target}/order_join/join={name}" for name in ("table", "global")]
    table_q = _start_table_join(spark, base, f"{target}/from_table", live=False, output=outputs[0], **options)
    global_q = _start_global_join(spark, base, f"{target}/from_global", output=outputs[1], **options)
    run_to_end(table_q, global_q)
    parts = [_without_batch(read_batches(spark, output)) for output in outputs]
    return parts[0].unionByName(parts[1])


def abandoned_checkout_job(spark: SparkSession, base: str, target: str | None = None, hours: int = 24,
                           **options: str) -> DataFrame:
    """Checkouts that no order of the same customer followed within ``hours``, from both live logs."""
    target = target or work_dir(spark, "abandoned_checkouts")
    checkouts = _log_stream(spark, base, "topic_log", **options).where(F.col("topic") == "checkout_events")
    orders = _log_stream(spark, base, "order_log", **options)
    run_to_end(jobs.start_follow_ups(checkouts, orders, f"{target}/reports", f"{target}/checkpoint", hours=hours))
    return jobs.unfollowed(spark, f"{target}/reports")


def device_readings_hourly_job(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Hourly figures per device from live readings; records that are no readings go to ``target``/quarantine."""
    target = target or work_dir(spark, "device_readings")
    pings = [_log_stream(spark, base, "topic_log", **options).where(F.col("topic") == "device_pings") for _ in range(2)]
    others = pings[1].where(~jobs.is_reading())
    run_to_end(
        jobs.start_hourly_readings(pings[0], f"{target}/hours", f"{target}/checkpoint"),
        jobs.start_dedupe(others, f"{target}/quarantine", f"{target}/quarantine_checkpoint"),
    )
    return jobs.hourly_readings(spark, f"{target}/hours")


def file_tail_job(spark: SparkSession, base: str, target: str | None = None, **options: str) -> DataFrame:
    """Lines of growing text files, read on from the last byte position at each of their reads."""
    target = target or work_dir(spark, "file_tail")
    snapshots = read_stream_table(spark, table_path(base, "file_snapshots"), SNAPSHOT_SCHEMA, **options)
    run_to_end(jobs.start_file_tail(snapshots, f"{target}/out", f"{target}/checkpoint"))
    return _without_batch(read_batches(spark, f"{target}/out/lines"))


# DuckDB queries stating each job's expected result, over views named after the tables.
_LOGS = "(SELECT * FROM topic_log UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM address_log)"

_LONG_STREAM_LOG = """
SELECT key, value, '{topic}' AS topic, CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset", "timestamp"
FROM (SELECT DISTINCT * FROM topic_log WHERE topic = 'stream_log')
WHERE length(regexp_replace(value, '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g')) > 5
"""

STREAM_LOG_COPY_JOB_SQL = _LONG_STREAM_LOG.format(topic="stream_log_copy")
STREAM_LOG_FILTER_JOB_SQL = _LONG_STREAM_LOG.format(topic="stream_log_filter")

STREAM_DEDUPE_RECORDS_SQL = f"""
SELECT key, value, topic, CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset",
       "timestamp"
FROM (SELECT DISTINCT * FROM {_LOGS})
"""

STREAM_PARTITION_COUNTS_SQL = f"""
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       CAST(max("offset") AS BIGINT) AS last_offset, max("timestamp") AS newest_timestamp
FROM {_LOGS} GROUP BY topic, "partition"
"""

STREAM_FILE_SINK_SQL = """
SELECT CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset", value AS line
FROM (SELECT DISTINCT * FROM topic_log WHERE topic = 'test') WHERE value IS NOT NULL
"""

ABANDONED_CHECKOUT_SQL = """
SELECT CAST(c."partition" AS INTEGER) AS "partition", CAST(c."offset" AS BIGINT) AS "offset", c.key, c.value, c."timestamp"
FROM (SELECT DISTINCT * FROM topic_log WHERE topic = 'checkout_events' AND key IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM order_log o WHERE o.key = c.key AND o."timestamp" >= c."timestamp"
                  AND o."timestamp" <= c."timestamp" + INTERVAL 24 HOUR)
"""

DEVICE_READINGS_HOURLY_SQL = r"""
WITH r AS (
  SELECT key, "timestamp", "partition", "offset",
         regexp_extract(value, '^\{"t":(-?[0-9]{1,9}),"h":(-?[0-9]{1,9}),"b":(-?[0-9]{1,9})\}$', ['t', 'h', 'b']) AS v
  FROM (SELECT DISTINCT * FROM topic_log WHERE topic = 'device_pings')
  WHERE key IS NOT NULL AND regexp_full_match(value, '\{"t":-?[0-9]{1,9},"h":-?[0-9]{1,9},"b":-?[0-9]{1,9}\}'))
SELECT key, date_trunc('hour', "timestamp") AS hour, CAST(count(*) AS BIGINT) AS readings,
       min(CAST(v.t AS INTEGER)) AS t_min, max(CAST(v.t AS INTEGER)) AS t_max,
       avg(CAST(v.t AS INTEGER)) AS t_mean, avg(CAST(v.h AS INTEGER)) AS h_mean,
       CAST(arg_max(v.b, ("timestamp", "partition", "offset")) AS INTEGER) AS b_last
FROM r GROUP BY ALL
"""
