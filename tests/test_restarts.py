"""Jobs run again after a stop, a rewind or a second call."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from recordflow.plans import consumer_jobs, file_jobs, producer_jobs, stream_jobs
from tests.oracle import rows

UNMARKED = shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc")


@pytest.mark.parametrize("job, output", [
    (consumer_jobs.consumer_log_job, "lines"),
    (consumer_jobs.worker_pool_consumer_job, "results"),
    (consumer_jobs.multi_reader_consumer_job, "results"),
])
def test_output_counts_once_it_is_complete(spark, small, job, output):
    first, stopped, uncommitted = (tempfile.mkdtemp(prefix="consumer-") for _ in range(3))
    everything = job(spark, small, first).count()
    assert everything > 0 and job(spark, small, first).count() == 0
    source = os.path.join(first, output)
    run = max(os.listdir(source), key=lambda r: spark.read.parquet(os.path.join(source, r)).count())
    shutil.copytree(os.path.join(source, run), os.path.join(stopped, output, run), ignore=UNMARKED)
    assert job(spark, small, stopped).count() == everything
    shutil.copytree(os.path.join(source, run), os.path.join(uncommitted, output, run))
    assert job(spark, small, uncommitted).count() == 0


def test_a_newer_commit_moves_the_group_back(spark, small):
    base, target = tempfile.mkdtemp(prefix="rewind-"), tempfile.mkdtemp(prefix="consumer-")
    for name in os.listdir(small):
        os.symlink(os.path.join(small, name), os.path.join(base, name))
    consumer_jobs.consumer_log_job(spark, base, target)
    commits = spark.read.parquet(os.path.join(small, "group_commits.parquet"))
    back = commits.where("group_id = 'test-group' and topic = 'test'").select(
        "group_id", "topic", "partition", F.lit(0).cast("bigint").alias("next_offset"),
        F.expr("current_timestamp() + interval 1 hour").cast(commits.schema["committed_at"].dataType).alias("committed_at"),
    ).distinct()
    os.unlink(os.path.join(base, "group_commits.parquet"))
    commits.unionByName(back).write.parquet(os.path.join(base, "group_commits.parquet"))
    logged = consumer_jobs.consumer_log_job(spark, base, target)
    partitions = [r.partition for r in back.select("partition").distinct().collect()]
    log = spark.read.parquet(os.path.join(small, "topic_log.parquet")).where(F.col("topic") == "test")
    assert logged.where(F.col("partition").isin(partitions)).count() == log.where(
        F.col("partition").isin(partitions)).select("partition", "offset").distinct().count()


def test_the_relay_exports_what_an_earlier_run_did_not(spark, small):
    first, stopped = (tempfile.mkdtemp(prefix="relay-") for _ in range(2))
    exported = rows(file_jobs.file_relay_job(spark, small, first).collect())
    shutil.copytree(os.path.join(first, "records"), os.path.join(stopped, "records"))
    assert exported and rows(file_jobs.file_relay_job(spark, small, stopped).collect()) == exported
    assert file_jobs.file_relay_job(spark, small, stopped).count() == 0


def test_rejected_sends_are_counted_once(spark, small):
    target = tempfile.mkdtemp(prefix="sends-")
    first = rows(producer_jobs.producer_pinned_send_job(spark, small, target).collect())
    assert rows(producer_jobs.producer_pinned_send_job(spark, small, target).collect()) == first
    assert spark.read.parquet(f"{target}/counts").count() == 1
    rejects = spark.read.parquet(f"{target}/rejects")
    assert rejects.count() == rejects.select("request_id").distinct().count()


def test_streams_read_folders_named_by_a_uri(spark, small):
    base = tempfile.mkdtemp(prefix="folders-")
    log = spark.read.parquet(os.path.join(small, "topic_log.parquet"))
    log.repartition(3).write.parquet(os.path.join(base, "topic_log.parquet"))
    found = stream_jobs.stream_log_copy_job(spark, f"file://{base}")
    assert rows(found.collect()) == rows(stream_jobs.stream_log_copy_job(spark, small).collect())
