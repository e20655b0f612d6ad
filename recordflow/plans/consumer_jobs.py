"""Consumer-group jobs: read from committed positions, process, commit.

Each job reads the group's committed positions (the input commit history
plus the commits the job itself stored under ``target``), processes the
unread records of the topic, writes its output, and only then appends the
new commits: greatest offset read + 1 per partition read. Partitions with
nothing read keep their stored commit. Running the job again on the same
``target`` continues from there.

A run that stopped after completing its output but before committing counts
as a commit made when its output was completed, so its records are not handed
over again. Output that a run did not complete counts for nothing. The latest
commit of a partition decides, also one that moves the group back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import cut_lineage, work_dir
from recordflow.functions.text import audit_line
from recordflow.operators import progress
from recordflow.operators.ordered import bucketed_scan, number_bucket
from recordflow.operators.processing import map_values, process_runs, try_values
from recordflow.operators.sizing import broadcast_if_small
from recordflow.plans.common import DEFAULT_INSTANT, logs, records, topic_records
from recordflow.sinks.tables import completed_runs, read_current, read_runs, replace_table
from recordflow.sources.records import read_catalog, read_commits, timestamp_literal


def committed_positions(spark: SparkSession, base: str) -> DataFrame:
    """Current commit of every group and partition, with commit count and rewinds."""
    return progress.committed_positions(read_commits(spark, base))


def unread_records(spark: SparkSession, base: str) -> DataFrame:
    """Records every group has not read yet in the topics it commits for."""
    starts = progress.group_start_positions(read_commits(spark, base), read_catalog(spark, base))
    return progress.unread(records(spark, base), starts).select(
        "group_id", "topic", "partition", "offset", "key", "value", "timestamp"
    )


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Offsets and records each group still has to read per partition."""
    return progress.consumer_lag(read_commits(spark, base), records(spark, base, []))


def consumer_delay_history(spark: SparkSession, base: str) -> DataFrame:
    """How long the next record had been waiting for a group at each of its commits."""
    return progress.commit_delays(read_commits(spark, base), logs(spark, base))


def positions_for_time(spark: SparkSession, base: str, instant: str = DEFAULT_INSTANT) -> DataFrame:
    """First offset at or after ``instant`` in every partition with records."""
    return progress.positions_for_time(logs(spark, base), timestamp_literal(instant))


def _group_commits(
    spark: SparkSession, base: str, target: str, group_id: str, topic: str, output: str
) -> DataFrame:
    commits = read_commits(spark, base)
    stored = read_runs(spark, os.path.join(target, "commits"))
    if stored is not None:
        commits = commits.unionByName(stored)
    committed = completed_runs(spark, os.path.join(target, "commits"))
    for run, written_at in completed_runs(spark, os.path.join(target, output)).items():
        if run not in committed:
            written = spark.read.parquet(os.path.join(target, output, run))
            done = written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).select(
                F.lit(group_id).alias("group_id"),
                F.lit(topic).alias("topic"),
                F.col("partition").cast("int").alias("partition"),
                F.col("next_offset").cast("bigint").alias("next_offset"),
                F.timestamp_micros(F.lit(written_at)).alias("committed_at"),
            )
            commits = commits.unionByName(done)
    return commits


def _unread_for_group(
    spark: SparkSession, base: str, target: str, group_id: str, topic: str, output: str
) -> DataFrame:
    """The topic's records at or after the group's position; partitions without a commit are read whole."""
    starts = progress.group_start_positions(
        _group_commits(spark, base, target, group_id, topic, output), read_catalog(spark, base), group_id, topic
    ).select("topic", "partition", "position")
    read = topic_records(spark, base, "topic_log", topic).join(
        broadcast_if_small(starts), ["topic", "partition"], "left"
    )
    return read.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")


def _new_run(spark: SparkSession) -> str:
    return work_dir(spark, "run").rsplit("/", 1)[-1]


def _commit(read: DataFrame, target: str, group_id: str, run: str) -> None:
    progress.progress_after(read, group_id).write.parquet(os.path.join(target, "commits", run))


def consumer_log_job(
    spark: SparkSession, base: str, target: str | None = None,
    group_id: str = "test-group", topic: str = "test",
) -> DataFrame:
    """Log every unread record of ``topic`` as one line, then commit the new positions."""
    target = target or work_dir(spark, "consumer_log")
    read = cut_lineage(_unread_for_group(spark, base, target, group_id, topic, "lines"))
    run = _new_run(spark)
    out = os.path.join(target, "lines", run)
    lines = read.select(
        "topic", "partition", "offset", "key", "value", "timestamp", audit_line().alias("line")
    )
    lines.write.parquet(out)
    _commit(read, target, group_id, run)
    return spark.read.parquet(out)


def identity_action(value: str | None) -> str | None:
    """The user action of the worker-pool job: returns the value unchanged."""
    return value


def worker_pool_consumer_job(
    spark: SparkSession, base: str, target: str | None = None,
    group_id: str = "test-group", topic: str = "test", action=identity_action,
    parallelism: int | None = None,
) -> DataFrame:
    """Hand every unread value to ``action`` in parallel, then record progress."""
    target = target or work_dir(spark, "worker_pool")
    read = cut_lineage(_unread_for_group(spark, base, target, group_id, topic, "results"))
    handed = map_values(read.select("partition", "offset", "value"), action, parallelism=parallelism)
    run = _new_run(spark)
    out = os.path.join(target, "results", run)
    handed.write.parquet(out)
    _commit(read, target, group_id, run)
    return spark.read.parquet(out)


def hand_on(name: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The user worker of the multi-reader job: passes every record on under its own name."""
    for batch in batches:
        columns = [pa.repeat(name, batch.num_rows), *map(batch.column, READ_COLUMNS)]
        yield pa.RecordBatch.from_arrays(columns, ["worker", *READ_COLUMNS])


READ_COLUMNS = ("partition", "offset", "value", "previous_offset")


def multi_reader_consumer_job(
    spark: SparkSession, base: str, target: str | None = None,
    group_id: str = "test-group-2", topic: str = "test", workers: int = 3,
    offset_bucket: int = 1_000_000, worker=hand_on,
) -> DataFrame:
    """Share the topic's partitions among ``workers`` named readers, each in offset order.

    Each partition belongs to one worker, whose function gets its records in
    rising offset order. ``previous_offset`` is the greatest offset read before a
    record in its partition. An offset-range scan attaches it to every record,
    so a large partition is read in several runs by several tasks.
    """
    target = target or work_dir(spark, "multi_reader")
    read = cut_lineage(_unread_for_group(spark, base, target, group_id, topic, "results"))
    scanned = bucketed_scan(
        read.select("topic", "partition", "offset", "value"),
        ["topic", "partition"],
        ["offset"],
        number_bucket(F.col("offset"), offset_bucket),
        max_before={"previous_offset": F.col("offset")},
    )
    handed = process_runs(
        scanned.select("topic", *READ_COLUMNS), worker,
        "worker string, partition int, offset bigint, value string, previous_offset bigint", workers=workers,
    )
    run = _new_run(spark)
    out = os.path.join(target, "results", run)
    handed.write.parquet(out)
    _commit(read, target, group_id, run)
    return spark.read.parquet(out)


def require_value(value: str | None) -> None:
    """The user action of the retry job: fails on a record without a value."""
    if value is None:
        raise ValueError("record without a value")


def consumer_retry_job(
    spark: SparkSession, base: str, target: str | None = None,
    group_id: str = "test-group", topic: str = "test", action=require_value,
) -> DataFrame:
    """Hand every unread value to an ``action`` that may fail, and never commit past a failure.

    ``target``/results holds what became of each record, ``target``/retry those that failed,
    ``target``/commits the position of each partition: its least failed offset, or its end.
    The next run repeats the failed records and passes over those done behind them.
    """
    target = target or work_dir(spark, "consumer_retry")
    commits = read_commits(spark, base)
    if (stored := read_runs(spark, os.path.join(target, "commits"))) is not None:
        commits = commits.unionByName(stored)
    starts = progress.group_start_positions(commits, read_catalog(spark, base), group_id, topic)
    starts = broadcast_if_small(starts.select("topic", "partition", "position"), materialize=True)
    read = topic_records(spark, base, "topic_log", topic).join(starts, ["topic", "partition"], "left")
    read = read.where(F.col("offset") >= F.coalesce("position", F.lit(0))).select("topic", "partition", "offset", "value")
    open_records = read
    if (earlier := read_runs(spark, os.path.join(target, "results"))) is not None:
        open_records = read.join(earlier.where("error IS NULL"), ["partition", "offset"], "left_anti")
    run = _new_run(spark)
    out = os.path.join(target, "results", run)
    try_values(open_records.select("partition", "offset", "value"), action).write.parquet(out)
    handed = spark.read.parquet(out)
    failed = handed.where("error IS NOT NULL")
    failed.write.parquet(os.path.join(target, "retry", run))
    ends = progress.progress_after(read, group_id)
    held = failed.groupBy("partition").agg(F.min("offset").alias("failed"))
    ends = ends.join(held, "partition", "left").select(
        "group_id", "topic", "partition", F.coalesce("failed", "next_offset").alias("next_offset"), "committed_at"
    )
    ends.write.parquet(os.path.join(target, "commits", run))
    positions = spark.read.parquet(os.path.join(target, "commits", run)).select("partition", "next_offset")
    return handed.join(broadcast_if_small(positions), "partition").select(
        "partition", "offset", "value", F.col("error").isNull().alias("done"), "next_offset"
    )


def reprocessed_records(spark: SparkSession, base: str) -> DataFrame:
    """Records that a group gets more than once because its committed position moved back."""
    delivered = logs(spark, base).select("topic", "partition", "offset", "key")
    found = progress.within_ranges(delivered, progress.rereads(read_commits(spark, base)))
    return found.select("group_id", "topic", "partition", "offset", "key", "reads")


def reader_balance_job(
    spark: SparkSession, base: str, target: str | None = None, workers: int = 3, worker_name: str = "consumer-thread-{}"
) -> DataFrame:
    """Share the partitions of each group among its workers by the records they have still to read.

    The assignment is stored as a table under ``target``. A later run begins with
    it and moves only what evens out the load, so without new records it moves nothing.
    """
    target = target or work_dir(spark, "reader_balance")
    starts = progress.group_start_positions(read_commits(spark, base), read_catalog(spark, base))
    waiting = progress.unread_counts(records(spark, base, []), starts)
    before = read_current(spark, target)
    if before is None:
        waiting = waiting.withColumn("worker", F.lit(None).cast("string"))
    else:
        waiting = waiting.join(before.select(*progress.TRIPLE, "worker"), progress.TRIPLE, "left")
    names = [worker_name.format(i) for i in range(workers)]

    def assign(rows: pd.DataFrame) -> pd.DataFrame:
        parts = list(zip(rows["topic"], rows["partition"]))
        held = {p: w for p, w in zip(parts, rows["worker"]) if isinstance(w, str)}
        given = progress.balance(dict(zip(parts, rows["unread"].tolist())), names, held)
        return rows.assign(worker=[given[p] for p in parts])

    # A group has as many rows here as its topics have partitions, however many records those hold.
    shared = waiting.select("group_id", "topic", "partition", "worker", "unread").groupBy("group_id").applyInPandas(
        assign, "group_id string, topic string, partition int, worker string, unread long"
    )
    return spark.read.parquet(replace_table(shared, target))


# DuckDB queries stating each job's expected result, over views named after the tables.
_LOGS = """(SELECT * FROM topic_log UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM address_log)"""
_RECORDS = f"""(SELECT DISTINCT * FROM {_LOGS})"""
_LATEST_COMMIT = """
latest AS (
  SELECT group_id, topic, "partition", next_offset,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM group_commits)
"""

COMMITTED_POSITIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, next_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits,
         max(next_offset) OVER (PARTITION BY group_id, topic, "partition") AS high
  FROM group_commits)
SELECT group_id, topic, CAST("partition" AS INTEGER) AS "partition", CAST(next_offset AS BIGINT) AS next_offset,
       committed_at, CAST(commits AS BIGINT) AS commits, next_offset < high AS rewound
FROM ranked WHERE rn = 1
"""

UNREAD_RECORDS_SQL = f"""
WITH {_LATEST_COMMIT},
groups AS (SELECT DISTINCT group_id, topic FROM group_commits),
parts AS (SELECT g.group_id, g.topic, CAST(p AS INTEGER) AS "partition"
          FROM groups g JOIN topic_catalog c ON g.topic = c.topic, range(c.partition_count) r(p)),
pos AS (SELECT parts.*, coalesce(latest.next_offset, 0) AS position
        FROM parts LEFT JOIN latest ON latest.rn = 1 AND parts.group_id = latest.group_id
             AND parts.topic = latest.topic AND parts."partition" = latest."partition")
SELECT pos.group_id, r.topic, CAST(r."partition" AS INTEGER) AS "partition", CAST(r."offset" AS BIGINT) AS "offset",
       r.key, r.value, r."timestamp"
FROM {_RECORDS} r JOIN pos ON r.topic = pos.topic AND r."partition" = pos."partition" AND r."offset" >= pos.position
"""

CONSUMER_LAG_SQL = f"""
WITH {_LATEST_COMMIT},
r AS {_RECORDS},
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY topic, "partition"),
cur AS (SELECT * FROM latest WHERE rn = 1)
SELECT cur.group_id, cur.topic, CAST(cur."partition" AS INTEGER) AS "partition",
       CAST(cur.next_offset AS BIGINT) AS committed, CAST(ends.end_offset AS BIGINT) AS end_offset,
       CAST(CASE WHEN ends.end_offset - cur.next_offset > 0 THEN ends.end_offset - cur.next_offset ELSE 0 END AS BIGINT) AS offset_lag,
       CAST((SELECT count(*) FROM r WHERE r.topic = cur.topic AND r."partition" = cur."partition"
             AND r."offset" >= cur.next_offset) AS BIGINT) AS pending_records
FROM cur LEFT JOIN ends ON cur.topic = ends.topic AND cur."partition" = ends."partition"
"""

CONSUMER_DELAY_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM group_commits),
waiting AS (
  SELECT c.*, r."timestamp" AS since
  FROM c ASOF LEFT JOIN {_RECORDS} r
    ON c.topic = r.topic AND c."partition" = r."partition" AND c.next_offset <= r."offset")
SELECT group_id, topic, CAST("partition" AS INTEGER) AS "partition", committed_at,
       CAST(next_offset AS BIGINT) AS next_offset,
       CASE WHEN since <= committed_at THEN since END AS waiting_since,
       CASE WHEN since <= committed_at THEN epoch_us(committed_at) - epoch_us(since) ELSE 0 END AS delay_us
FROM waiting
"""

POSITIONS_FOR_TIME_SQL = f"""
SELECT topic, CAST("partition" AS INTEGER) AS "partition",
       CAST(min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN "offset" END) AS BIGINT) AS "offset"
FROM {_LOGS} GROUP BY topic, "partition"
"""

_GROUP_UNREAD = """
WITH latest AS (
  SELECT "partition", next_offset,
         row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM group_commits WHERE group_id = '{group}' AND topic = 'test'),
r AS (SELECT DISTINCT * FROM topic_log WHERE topic = 'test'),
u AS (SELECT r.* FROM r LEFT JOIN latest l ON l.rn = 1 AND r."partition" = l."partition"
      WHERE r."offset" >= coalesce(l.next_offset, 0))
"""

CONSUMER_LOG_JOB_SQL = _GROUP_UNREAD.format(group="test-group") + """
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset", key, value,
       "timestamp", topic || '-' || CAST("partition" AS VARCHAR) || '@' || CAST("offset" AS VARCHAR)
       || ' key=' || coalesce(key, 'null') || ' value=' || coalesce(value, 'null') AS line
FROM u
"""

WORKER_POOL_CONSUMER_JOB_SQL = _GROUP_UNREAD.format(group="test-group") + """
SELECT CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset", value FROM u
"""

MULTI_READER_CONSUMER_JOB_SQL = _GROUP_UNREAD.format(group="test-group-2") + """
SELECT 'consumer-thread-' || CAST("partition" % 3 AS VARCHAR) AS worker, CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset", value,
       CAST(lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS BIGINT) AS previous_offset
FROM u
"""

CONSUMER_RETRY_JOB_SQL = _GROUP_UNREAD.format(group="test-group") + """
SELECT CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset", value,
       value IS NOT NULL AS done,
       CAST(coalesce(min(CASE WHEN value IS NULL THEN "offset" END) OVER (PARTITION BY "partition"),
                     max("offset") OVER (PARTITION BY "partition") + 1) AS BIGINT) AS next_offset
FROM u
"""

REPROCESSED_RECORDS_SQL = f"""
WITH c AS (
  SELECT *, lead(next_offset) OVER w AS upto, row_number() OVER w AS place
  FROM (SELECT DISTINCT * FROM group_commits)
  WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset)),
stretches AS (
  SELECT group_id, topic, "partition", next_offset AS since, upto FROM c
  UNION ALL SELECT group_id, topic, "partition", 0, next_offset FROM c WHERE place = 1)
SELECT s.group_id, s.topic, CAST(s."partition" AS INTEGER) AS "partition", CAST(r."offset" AS BIGINT) AS "offset",
       r.key, CAST(count(*) AS BIGINT) AS reads
FROM stretches s JOIN {_RECORDS} r ON r.topic = s.topic AND r."partition" = s."partition"
     AND r."offset" >= s.since AND (s.upto IS NULL OR r."offset" < s.upto)
GROUP BY ALL HAVING count(*) > 1
"""
