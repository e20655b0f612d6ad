"""Jobs that read, render, check and profile the record logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import cut_lineage, work_dir
from recordflow.functions.text import audit_line, utf16_length, utf8_bytes, utf8_text
from recordflow.operators import profiling, sketches
from recordflow.operators.progress import TRIPLE, latest_commits
from recordflow.operators.progress import read_positions as next_offsets
from recordflow.operators.records import distinct_records
from recordflow.operators.records import records_for_key as matching_key
from recordflow.operators.records import with_deliveries
from recordflow.operators.sizing import broadcast_if_small
from recordflow.plans.common import logs, records, topic_records
from recordflow.schema import POSITION, RECORD_COLUMNS
from recordflow.sinks.tables import replace_table
from recordflow.sources.records import (
    LOG_TABLES,
    read_catalog,
    read_commits,
    read_outbox,
    read_records,
    read_snapshots,
    table_path,
    timestamp_literal,
)


def scan_records(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the three logs with the declared record schema, as delivered."""
    return logs(spark, base)


def scan_partitions(
    spark: SparkSession, base: str, topic: str = "test", partitions: tuple[int, ...] = (0,)
) -> DataFrame:
    """Rows of chosen partitions of one topic; the filter reaches the Parquet scan."""
    return read_records(
        spark, table_path(base, "topic_log"), topics=[topic], partitions=list(partitions)
    )


def format_records(spark: SparkSession, base: str) -> DataFrame:
    """One audit line per record: ``topic-partition@offset key=K value=V``."""
    return records(spark, base, ["key", "value"]).select(*POSITION, audit_line().alias("line"))


def _value_lengths(delivered: DataFrame) -> DataFrame:
    """Value length of every record; repeated deliveries are dropped by position and length, not by text."""
    return delivered.select(*POSITION, utf16_length(F.col("value")).alias("utf16_length")).distinct()


def value_utf16_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Length of every topic_log value in UTF-16 code units."""
    return _value_lengths(read_records(spark, table_path(base, "topic_log")))


def encode_records(spark: SparkSession, base: str) -> DataFrame:
    """UTF-8 bytes of every topic_log key and value."""
    return topic_records(spark, base, "topic_log", columns=["key", "value"]).select(
        *POSITION,
        utf8_bytes(F.col("key")).alias("key_bytes"),
        utf8_bytes(F.col("value")).alias("value_bytes"),
    )


def decode_records(spark: SparkSession, base: str) -> DataFrame:
    """The text of every file read, decoded from its bytes; invalid sequences become U+FFFD."""
    return read_snapshots(spark, base).select("filename", "read_at", utf8_text(F.col("content")).alias("text"))


def _all_keys(spark: SparkSession, base: str) -> DataFrame:
    return logs(spark, base).select("key").unionByName(read_outbox(spark, base).select("key"))


def key_hash(spark: SparkSession, base: str) -> DataFrame:
    """Routing hash of every distinct key in the logs and the outbox."""
    return profiling.key_hashes(_all_keys(spark, base))


def near_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys that differ only by surrounding white space or letter case."""
    return profiling.near_duplicate_keys(_all_keys(spark, base))


def records_for_key(spark: SparkSession, base: str, key: str = "cust-0000000042") -> DataFrame:
    """Every record with one exact key across the logs."""
    return matching_key(logs(spark, base), key)


def dedupe_redelivered_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One row per record with its delivery count, stored as a table."""
    target = target or work_dir(spark, "deduplicated_records")
    return spark.read.parquet(replace_table(with_deliveries(logs(spark, base)), target))


def read_positions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Next offset per partition after reading everything; stored for a later run."""
    target = target or work_dir(spark, "read_positions")
    return spark.read.parquet(replace_table(next_offsets(logs(spark, base)), target))


def topic_admin_listing(spark: SparkSession, base: str) -> DataFrame:
    """Every topic and partition with settings, record count and offset range."""
    return profiling.topic_listing(read_catalog(spark, base), records(spark, base, []))


def offset_continuity_check(spark: SparkSession, base: str) -> DataFrame:
    """Repeated deliveries, gaps and conflicts per partition."""
    return profiling.offset_continuity(logs(spark, base))


def late_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Records older than an earlier record of their partition."""
    return profiling.late_records(logs(spark, base))


def partition_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """Records and bytes per partition against the topic mean."""
    return profiling.partition_skew(read_catalog(spark, base), logs(spark, base))


def hot_keys(spark: SparkSession, base: str) -> DataFrame:
    """Top ten keys by records in each topic."""
    return profiling.hot_keys(records(spark, base, ["key"]))


def routing_mismatch_check(spark: SparkSession, base: str) -> DataFrame:
    """Keyed records that sit outside their default-routing partition."""
    return profiling.routing_mismatches(read_catalog(spark, base), records(spark, base, ["key"]))


def validate_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Check records against the catalog and the log rules; split clean and rejected.

    One pass over the logs writes a new version of the table at ``target``,
    partitioned by ``outcome``: ``clean`` holds the valid records unchanged,
    ``quarantine`` the rejected rows with the array of their ``reasons``
    (read them with ``clean_records`` and ``quarantined_records``). The
    rejected (topic, partition, offset, reason) rows are returned.
    """
    checked = profiling.record_problems(read_catalog(spark, base), logs(spark, base))
    valid = F.size("reasons") == 0
    table = checked.select(
        *RECORD_COLUMNS,
        F.when(~valid, F.col("reasons")).alias("reasons"),
        F.when(valid, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
    )
    version = replace_table(table, target or work_dir(spark, "validated_records"), partition_by=["outcome"])
    return quarantined_records(spark, version).select(*POSITION, F.explode("reasons").alias("reason")).distinct()


def log_retention_job(
    spark: SparkSession, base: str, target: str | None = None, cutoff: str = "2026-03-23T00:00:00+00:00"
) -> DataFrame:
    """Remove expired records from the topics with cleanup policy delete, and name the groups that lose unread ones.

    A partition keeps everything from its first record that is not older than ``cutoff``.
    The logs without the removed records are written under ``target``, one
    table each, and the figures of each partition as ``target``/partitions.
    """
    target = target or work_dir(spark, "log_retention")
    policy = read_catalog(spark, base).where(F.col("cleanup_policy") == "delete").select("topic")
    expiring = logs(spark, base).join(broadcast_if_small(policy), "topic", "left_semi")
    fresh = F.min(F.when(F.col("timestamp") >= timestamp_literal(cutoff), F.col("offset")))
    starts = expiring.groupBy("topic", "partition").agg(F.coalesce(fresh, F.max("offset") + 1).alias("start_offset"))
    starts = broadcast_if_small(starts, materialize=True)
    old = F.col("offset") < F.col("start_offset")
    figures = distinct_records(expiring, []).join(starts, ["topic", "partition"]).groupBy(*starts.columns).agg(
        F.count_if(old).alias("removed"), F.count_if(~old).alias("kept"),
        F.max(F.when(old, F.col("offset"))).alias("last_removed"),
    )
    figures = cut_lineage(figures)
    commits = read_commits(spark, base)
    readers = commits.select("group_id", "topic").distinct()
    losing = figures.where("removed > 0").join(readers, "topic").join(latest_commits(commits), TRIPLE, "left")
    losing = losing.where(F.coalesce("next_offset", F.lit(0)) <= F.col("last_removed"))
    losing = losing.groupBy("topic", "partition").agg(F.sort_array(F.collect_set("group_id")).alias("losing_groups"))
    for table in LOG_TABLES:
        rows = read_records(spark, table_path(base, table)).join(starts, ["topic", "partition"], "left")
        kept = rows.where(F.col("start_offset").isNull() | ~old).select(*RECORD_COLUMNS)
        replace_table(kept, f"{target}/{table}")
    none = F.array().cast("array<string>")
    result = figures.join(losing, ["topic", "partition"], "left").select(
        *starts.columns, "removed", "kept", F.coalesce("losing_groups", none).alias("losing_groups")
    )
    return spark.read.parquet(replace_table(result, f"{target}/partitions"))


CLEAN, QUARANTINE = "clean", "quarantine"


def clean_records(spark: SparkSession, version: str) -> DataFrame:
    """The valid records of a validation output folder, unchanged."""
    out = spark.read.parquet(version)
    return out.where(F.col("outcome") == CLEAN).select(*RECORD_COLUMNS)


def quarantined_records(spark: SparkSession, version: str) -> DataFrame:
    """The rejected rows of a validation output folder with their ``reasons``."""
    out = spark.read.parquet(version)
    return out.where(F.col("outcome") == QUARANTINE).select(*RECORD_COLUMNS, "reasons")


def repartition_key_movement(spark: SparkSession, base: str) -> DataFrame:
    """Keys and records per topic that would move if its partition count doubled."""
    return profiling.repartition_movement(read_catalog(spark, base), records(spark, base, ["key"]))


def approx_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct keys per topic (HyperLogLog, 1% relative error)."""
    return profiling.approx_distinct_keys(logs(spark, base))


def approx_value_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, p90 and p99 of value length per topic."""
    return profiling.approx_length_quantiles(_value_lengths(logs(spark, base)))


def approx_heavy_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys holding at least 1% of their topic, found in bounded memory."""
    return sketches.heavy_keys(records(spark, base, ["key"]))


# DuckDB queries stating each job's expected result, over views named after the tables.
_LOGS = """(SELECT * FROM topic_log UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM address_log)"""
_RECORDS = f"""(SELECT DISTINCT * FROM {_LOGS})"""

SCAN_RECORDS_SQL = f"""
SELECT key, value, topic, CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset", "timestamp" FROM {_LOGS}
"""

SCAN_PARTITIONS_SQL = """
SELECT key, value, topic, CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset", "timestamp"
FROM topic_log WHERE topic = 'test' AND "partition" IN (0)
"""

FORMAT_RECORDS_SQL = f"""
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset",
       topic || '-' || CAST("partition" AS VARCHAR) || '@' || CAST("offset" AS VARCHAR)
       || ' key=' || coalesce(key, 'null') || ' value=' || coalesce(value, 'null') AS line
FROM {_RECORDS}
"""

VALUE_UTF16_LENGTHS_SQL = """
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset",
       CAST(length(regexp_replace(value, '[\\x{10000}-\\x{10FFFF}]', 'xx', 'g')) AS INTEGER) AS utf16_length
FROM (SELECT DISTINCT * FROM topic_log)
"""

ENCODE_RECORDS_SQL = """
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset",
       encode(key) AS key_bytes, encode(value) AS value_bytes
FROM (SELECT DISTINCT * FROM topic_log)
"""

RECORDS_FOR_KEY_SQL = f"""
SELECT key, value, topic, CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset", "timestamp"
FROM {_RECORDS} WHERE key = 'cust-0000000042'
"""

DEDUPE_REDELIVERED_RECORDS_SQL = f"""
SELECT key, value, topic, CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset", "timestamp", CAST(count(*) AS INTEGER) AS deliveries
FROM {_LOGS} GROUP BY ALL
"""

READ_POSITIONS_SQL = f"""
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST(max("offset") + 1 AS BIGINT) AS next_offset
FROM {_LOGS} GROUP BY topic, "partition"
"""

TOPIC_ADMIN_LISTING_SQL = f"""
WITH parts AS (
  SELECT topic, CAST(p AS INTEGER) AS "partition", partition_count, cleanup_policy
  FROM topic_catalog, range(partition_count) t(p)),
stats AS (
  SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset
  FROM {_RECORDS} GROUP BY topic, "partition")
SELECT parts.topic, parts."partition", CAST(partition_count AS INTEGER) AS partition_count, cleanup_policy,
       CAST(coalesce(records, 0) AS BIGINT) AS records, CAST(first_offset AS BIGINT) AS first_offset,
       CAST(last_offset AS BIGINT) AS last_offset
FROM parts LEFT JOIN stats ON parts.topic = stats.topic AND parts."partition" = stats."partition"
"""

OFFSET_CONTINUITY_CHECK_SQL = f"""
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n,
         CAST(count(DISTINCT (key, value, "timestamp")) > 1 AS INTEGER) AS conflict
  FROM {_LOGS} GROUP BY topic, "partition", "offset")
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST(sum(n) AS BIGINT) AS delivered_rows,
       CAST(count(*) AS BIGINT) AS records, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(min("offset") AS BIGINT) AS first_offset, CAST(max("offset") AS BIGINT) AS last_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
       CAST(sum(conflict) AS BIGINT) AS conflicts
FROM per_offset GROUP BY topic, "partition"
"""

LATE_RECORD_REPORT_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM {_RECORDS})
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset",
       "timestamp", prior_max, CAST(epoch_us(prior_max) - epoch_us("timestamp") AS BIGINT) AS lateness_us
FROM r WHERE "timestamp" < prior_max
"""

PARTITION_SKEW_REPORT_SQL = f"""
WITH stats AS (
  SELECT topic, "partition", count(*) AS records,
         sum(coalesce(octet_length(encode(key)), 0) + coalesce(octet_length(encode(value)), 0)) AS bytes
  FROM {_RECORDS} GROUP BY topic, "partition"),
totals AS (SELECT topic, sum(records) AS topic_records FROM stats GROUP BY topic),
parts AS (
  SELECT c.topic, CAST(p AS INTEGER) AS "partition", c.partition_count, t.topic_records
  FROM topic_catalog c JOIN totals t ON c.topic = t.topic, range(c.partition_count) r(p))
SELECT parts.topic, parts."partition", CAST(coalesce(records, 0) AS BIGINT) AS records,
       CAST(coalesce(bytes, 0) AS BIGINT) AS bytes,
       CAST(coalesce(records, 0) / topic_records AS DOUBLE) AS share,
       CAST(coalesce(records, 0) / (topic_records / partition_count) AS DOUBLE) AS skew
FROM parts LEFT JOIN stats ON parts.topic = stats.topic AND parts."partition" = stats."partition"
"""

HOT_KEYS_SQL = f"""
WITH r AS {_RECORDS},
totals AS (SELECT topic, count(*) AS n FROM r GROUP BY topic),
counts AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY topic, key),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM counts)
SELECT ranked.topic, CAST(rank AS INTEGER) AS rank, key, CAST(records AS BIGINT) AS records,
       CAST(records / n AS DOUBLE) AS share
FROM ranked JOIN totals ON ranked.topic = totals.topic WHERE rank <= 10
"""

VALIDATE_RECORDS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM {_LOGS}),
v AS (SELECT d.*, c.partition_count AS n,
             count(*) OVER (PARTITION BY d.topic, d."partition", d."offset") AS versions
      FROM d LEFT JOIN topic_catalog c ON d.topic = c.topic),
reasons AS (
  SELECT topic, "partition", "offset", 'unknown_topic' AS reason FROM v WHERE n IS NULL
  UNION ALL SELECT topic, "partition", "offset", 'bad_partition' FROM v
    WHERE "partition" IS NULL OR "partition" < 0 OR (n IS NOT NULL AND "partition" >= n)
  UNION ALL SELECT topic, "partition", "offset", 'bad_offset' FROM v WHERE "offset" IS NULL OR "offset" < 0
  UNION ALL SELECT topic, "partition", "offset", 'null_timestamp' FROM v WHERE "timestamp" IS NULL
  UNION ALL SELECT topic, "partition", "offset", 'conflict' FROM v
    WHERE versions > 1 AND topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL)
SELECT DISTINCT topic, CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset", reason
FROM reasons
"""

LOG_RETENTION_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp"
  FROM (SELECT * FROM topic_log UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM address_log)
  WHERE topic IN (SELECT topic FROM topic_catalog WHERE cleanup_policy = 'delete')),
s AS (
  SELECT topic, "partition",
         coalesce(min("offset") FILTER ("timestamp" >= TIMESTAMPTZ '2026-03-23 00:00:00+00'), max("offset") + 1) AS start_offset
  FROM r GROUP BY ALL),
latest AS (
  SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS next_offset
  FROM group_commits GROUP BY ALL),
lost AS (
  SELECT DISTINCT g.group_id, r.topic, r."partition"
  FROM r JOIN s USING (topic, "partition") JOIN (SELECT DISTINCT group_id, topic FROM group_commits) g ON g.topic = r.topic
       LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = r.topic AND l."partition" = r."partition"
  WHERE r."offset" < s.start_offset AND r."offset" >= coalesce(l.next_offset, 0))
SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST(start_offset AS BIGINT) AS start_offset,
       CAST(count(*) FILTER ("offset" < start_offset) AS BIGINT) AS removed,
       CAST(count(*) FILTER ("offset" >= start_offset) AS BIGINT) AS kept,
       coalesce((SELECT list(group_id ORDER BY group_id) FROM lost
                 WHERE lost.topic = r.topic AND lost."partition" = r."partition"), []) AS losing_groups
FROM r JOIN s USING (topic, "partition") GROUP BY topic, "partition", start_offset
"""
