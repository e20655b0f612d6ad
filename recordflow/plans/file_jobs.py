"""Jobs that move text files into topics and topics into text files.

``file_source_job`` turns the lines of each file past its stored position
into keyless records and stores the new positions only after the records
are written; ``file_sink_job`` exports a topic's values as text;
``file_relay_job`` does both in a row. Positions are kept under ``target``
as an append-only table, the greatest position per file being current, so
positions never go back and a second run over unchanged files emits nothing.
Records that a run completed under ``target`` count as read, so a run that
stopped before storing its positions does not emit those lines again. The
relay first exports the records of earlier runs that were not exported.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import cut_lineage, work_dir
from recordflow.operators import lines
from recordflow.plans.common import topic_records
from recordflow.schema import SOURCE_POSITION_SCHEMA
from recordflow.sinks.tables import append_table, completed_runs, read_if_present, read_runs
from recordflow.sinks.text import write_lines
from recordflow.sources.records import read_snapshots, read_source_positions


def source_options(files: str | None, topic: str | None = None) -> tuple[str, str]:
    """Check the line source options: a file name pattern is required, the topic defaults to test."""
    if not files or not files.strip():
        raise ValueError("the line source needs the file names to read (a name or a glob pattern)")
    return files, (topic or "test")


def _positions(spark: SparkSession, base: str, target: str) -> DataFrame:
    start = read_source_positions(spark, base)
    stored = read_if_present(spark, os.path.join(target, "positions"), SOURCE_POSITION_SCHEMA)
    if stored is not None:
        start = start.unionByName(stored)
    written = read_runs(spark, os.path.join(target, "records"))
    if written is not None:
        start = start.unionByName(written.groupBy("filename").agg(F.max("position").alias("position")))
    return start.groupBy("filename").agg(F.max("position").alias("position"))


def _run_dir(spark: SparkSession, target: str, name: str) -> str:
    return os.path.join(target, name, work_dir(spark, "run").rsplit("/", 1)[-1])


def _ingest(spark: SparkSession, base: str, target: str, files: str, topic: str):
    snaps = lines.latest_snapshots(read_snapshots(spark, base).where(lines.glob_filter(files)))
    snaps = cut_lineage(lines.with_stored_positions(snaps, _positions(spark, base, target)))
    after = F.coalesce(F.col("stored_position"), F.lit(0).cast("bigint"))
    emitted = lines.new_lines(snaps, after, topic)
    invalid = snaps.where(~lines.is_valid_text(F.col("content"))).select("filename", "read_at")
    text = lines.file_text(F.col("content"))
    new_positions = snaps.where(lines.is_valid_text(F.col("content"))).select(
        "filename", F.greatest(after, lines.line_count(text)).alias("position")
    )
    return emitted, invalid, new_positions


def file_source_job(
    spark: SparkSession, base: str, target: str | None = None, files: str = "*", topic: str | None = None
) -> DataFrame:
    """Lines past each file's stored position as keyless records of ``topic``."""
    files, topic = source_options(files, topic)
    target = target or work_dir(spark, "file_source")
    emitted, invalid, new_positions = _ingest(spark, base, target, files, topic)
    out = _run_dir(spark, target, "records")
    emitted.write.parquet(out)
    append_table(invalid, os.path.join(target, "quarantine"))
    append_table(new_positions, os.path.join(target, "positions"))
    return spark.read.parquet(out)


def ingest_lines(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every line of every file's latest read, numbered from 1; invalid files quarantined."""
    target = target or work_dir(spark, "ingest_lines")
    snaps = lines.latest_snapshots(read_snapshots(spark, base))
    append_table(
        snaps.where(~lines.is_valid_text(F.col("content"))).select("filename", "read_at"),
        os.path.join(target, "quarantine"),
    )
    return lines.new_lines(snaps, F.lit(0).cast("bigint")).select("filename", "position", "value")


def file_source_replay(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Replay every read of every file in time order, emitting new lines at each read."""
    target = target or work_dir(spark, "file_replay")
    snaps = read_snapshots(spark, base)
    start = read_source_positions(spark, base)
    plan = cut_lineage(lines.replay_plan(snaps, start))
    emitted, final = lines.replay(snaps, start, plan=plan)
    stopped = plan.where(~F.col("valid")).groupBy("filename").agg(F.min("read_at").alias("stopped_at"))
    append_table(stopped, os.path.join(target, "stopped_files"))
    append_table(final, os.path.join(target, "positions"))
    return emitted


def file_ingest_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines in its latest read, stored position and lines waiting."""
    return lines.backlog(read_snapshots(spark, base), read_source_positions(spark, base))


def file_truncation_check(spark: SparkSession, base: str) -> DataFrame:
    """Reads at which a file held fewer lines than at the read before."""
    return lines.truncations(read_snapshots(spark, base))


def export_values(records: DataFrame, target: str) -> DataFrame:
    """Write non-NULL values as text under a new folder of ``target``; list NULL ones as rejects.

    Returns the written records: partition, offset, line.
    """
    written = records.where(F.col("value").isNotNull())
    write_lines(written, _run_dir(records.sparkSession, target, "files"))
    append_table(
        records.where(F.col("value").isNull()).select("topic", "partition", "offset", "key"),
        os.path.join(target, "rejects"),
    )
    return written.select("partition", "offset", F.col("value").alias("line"))


def file_sink_job(spark: SparkSession, base: str, target: str | None = None, topic: str = "test") -> DataFrame:
    """Export the values of ``topic`` to text files, each partition in offset order."""
    target = target or work_dir(spark, "file_sink")
    return export_values(topic_records(spark, base, "topic_log", topic), target)


def file_relay_job(
    spark: SparkSession, base: str, target: str | None = None, files: str = "*", topic: str | None = None
) -> DataFrame:
    """File to records to file: ingest new lines into ``topic``, export them as text.

    Every run of records is exported once, those of earlier runs that stopped
    before their export first. New positions are stored after the export.
    Returns the lines exported.
    """
    files, topic = source_options(files, topic)
    target = target or work_dir(spark, "file_relay")
    emitted, invalid, new_positions = _ingest(spark, base, target, files, topic)
    emitted.write.parquet(_run_dir(spark, target, "records"))
    append_table(invalid, os.path.join(target, "quarantine"))
    # An export is named after its run and attempt; an attempt that was not completed does not count.
    exported = {name.split(".")[0] for name in completed_runs(spark, os.path.join(target, "files"))}
    waiting = sorted(set(completed_runs(spark, os.path.join(target, "records"))) - exported)
    for run in waiting:
        attempt = f"{run}.{work_dir(spark, 'attempt').rsplit('-', 1)[-1]}"
        records = spark.read.parquet(os.path.join(target, "records", run))
        write_lines(records, os.path.join(target, "files", attempt), order=("filename", "position"))
    append_table(new_positions, os.path.join(target, "positions"))
    records = spark.read.parquet(*(os.path.join(target, "records", run) for run in waiting))
    return records.select("filename", "position", F.col("value").alias("line"))


# DuckDB queries stating each job's expected result, over views named after the tables.
FILE_SINK_JOB_SQL = """
SELECT CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset", value AS line
FROM (SELECT DISTINCT * FROM topic_log WHERE topic = 'test') WHERE value IS NOT NULL
"""
