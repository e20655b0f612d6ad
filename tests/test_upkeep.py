"""Retries, retention, shared partitions, published orders, checkouts, device readings and followed files."""

from __future__ import annotations

import re
import tempfile
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordflow.operators import progress
from recordflow.operators.lines import complete_lines
from recordflow.plans import consumer_jobs, log_jobs, producer_jobs, stream_jobs
from recordflow.sinks.tables import read_current
from recordflow.streaming.keyed_state import FollowUpMatcher
from tests.brute import murmur2, table
from tests.oracle import assert_same, rows
from tests.test_streaming import _sliced_copy

CASES = [
    (consumer_jobs.consumer_retry_job, consumer_jobs.CONSUMER_RETRY_JOB_SQL),
    (consumer_jobs.reprocessed_records, consumer_jobs.REPROCESSED_RECORDS_SQL),
    (log_jobs.log_retention_job, log_jobs.LOG_RETENTION_SQL),
    (stream_jobs.abandoned_checkout_job, stream_jobs.ABANDONED_CHECKOUT_SQL),
    (stream_jobs.device_readings_hourly_job, stream_jobs.DEVICE_READINGS_HOURLY_SQL),
]


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_equal_to_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert assert_same(job(spark, base), base, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[3:], ids=[c[0].__name__ for c in CASES[3:]])
def test_streams_continue_after_a_stop(spark, small, job, sql):
    """Orders and readings that come in later batches still count, and nothing counts twice."""
    source, target = _sliced_copy(small, 4, upto=2), tempfile.mkdtemp(prefix="restart-")
    job(spark, source, target, maxFilesPerTrigger="1").count()
    _sliced_copy(small, 4, into=source)
    assert_same(job(spark, source, target, maxFilesPerTrigger="1"), small, sql)


class HeldValue:
    """A state value held in memory."""

    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_a_busy_customer_needs_two_order_times():
    """However many orders a key has, a slice of time remembers its last one and the first one after the slice."""
    states = defaultdict(HeldValue)
    handle = type("Handle", (), {"getValueState": lambda self, name, schema: states[name]})()
    matcher = FollowUpMatcher(100)
    matcher.init(handle)

    def report(*given):
        columns = ["key", "kind", "at", "partition", "offset", "value"]
        found = pd.concat(matcher.handleInputRows((1000, 0), iter([pd.DataFrame(list(given), columns=columns)]), None))
        return sorted(zip(found["offset"], found["followed"], found["value"]))

    # Made up for the test. Kinds: 0 a checkout, 1 an order of the same slice, 2 one of the next slice.
    orders = [("a", 1, 1000 + i % 50, 0, i, None) for i in range(500)] + [("b", 2, 1101 + i, 0, i, None) for i in range(50)]
    checkouts = [("a", 0, 1049, 0, 1, "x"), ("a", 0, 1050, 0, 2, "x"), ("b", 0, 1001, 0, 3, "x"), ("b", 0, 1000, 0, 4, "x")]
    assert report(*orders, *checkouts) == [(1, True, "x"), (2, False, "x"), (3, True, "x"), (4, False, "x")]
    assert [len(column) for column in states["orders"].value] == [2, 2, 2]
    assert report(("b", 2, 1100, 0, 9, None)) == [(4, True, None)]
    assert states["waiting"].value == (["a"], [1050], [0], [2])


def test_only_failed_records_are_repeated(spark, medium):
    target = tempfile.mkdtemp(prefix="retry-")
    first = consumer_jobs.consumer_retry_job(spark, medium, target).collect()
    failed = {(r["partition"], r["offset"]) for r in first if not r["done"]}
    assert failed and len(failed) < len(first)
    again = consumer_jobs.consumer_retry_job(spark, medium, target).collect()
    assert {(r["partition"], r["offset"]) for r in again} == failed and not any(r["done"] for r in again)
    held = {r["partition"]: r["next_offset"] for r in first if (r["partition"], r["next_offset"]) in failed}
    assert {r["partition"]: r["next_offset"] for r in again} == held
    # Once the action accepts them, the positions reach the ends.
    mended = consumer_jobs.consumer_retry_job(spark, medium, target, action=str).collect()
    assert {(r["partition"], r["offset"]) for r in mended} == failed and all(r["done"] for r in mended)
    ends = defaultdict(int)
    for r in first:
        ends[r["partition"]] = max(ends[r["partition"]], r["offset"] + 1)
    assert all(r["next_offset"] == ends[r["partition"]] for r in mended)
    assert consumer_jobs.consumer_retry_job(spark, medium, target).count() == 0


def test_removed_records_are_gone_and_compacted_topics_stay(spark, small):
    target = tempfile.mkdtemp(prefix="retention-")
    removed = sum(r["removed"] for r in log_jobs.log_retention_job(spark, small, target).collect())
    kept = {t: read_current(spark, f"{target}/{t}") for t in log_jobs.LOG_TABLES}
    left = sum(kept[t].select("topic", "partition", "offset").distinct().count() for t in kept)
    assert removed and left + removed == log_jobs.records(spark, small, []).count()
    assert rows(kept["address_log"].collect()) == rows(spark.read.parquet(f"{small}/address_log.parquet").select(*kept["address_log"].columns).collect())


def test_records_meet_only_the_ranges_near_them(spark, small):
    """A group that moves back often has many ranges in a partition; offsets may lie far apart."""
    offsets = [*range(0, 6000, 7), 2**20, 2**40 + 5, 2**62]
    ranges = [(i, i * 50 + i % 3, i * 50 + 20 + i % 11) for i in range(100)]
    ranges += [(100, 3000, 2**41), (101, 5990, None), (102, 2**62, 2**62 + 1), (103, 2**50, 2**61)]
    log = spark.createDataFrame([("t", 0, o) for o in offsets] * 2, "topic string, partition int, offset long")
    read = spark.createDataFrame(
        [("t", p, *r) for r in ranges for p in (0, 1)], "topic string, partition int, id int, from_offset long, upto long"
    )
    found = progress.within_ranges(log, read).select("id", "offset").collect()
    expected = [(i, o) for o in offsets for i, begin, end in ranges if begin <= o and (end is None or o < end)]
    assert sorted(map(tuple, found)) == sorted(expected)
    plan = consumer_jobs.reprocessed_records(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[topic#\d+, partition#\d+, _block#", plan)


def uneven(assignment: list) -> list:
    """Partitions whose worker could give them away and still have more than the one that takes them."""
    load, parts = defaultdict(int), defaultdict(list)
    for r in assignment:
        load[r["group_id"], r["worker"]] += r["unread"]
        parts[r["group_id"], r["worker"]].append(r["unread"])
    names = [f"consumer-thread-{i}" for i in range(3)]
    return [
        (g, w, n) for (g, w), held in parts.items() for n in held if n
        and any(load[g, other] + n < load[g, w] for other in names)
    ]


def test_workers_share_the_unread_records(spark, small):
    target = tempfile.mkdtemp(prefix="balance-")
    found = consumer_jobs.reader_balance_job(spark, small, target)
    assignment = found.collect()
    assert assignment and not uneven(assignment)
    assert rows(consumer_jobs.reader_balance_job(spark, small, target).collect()) == rows(assignment)
    assert rows(consumer_jobs.reader_balance_job(spark, small).collect()) == rows(assignment)
    waiting = consumer_jobs.unread_records(spark, small).groupBy("group_id", "topic", "partition").count()
    assert rows(found.where("unread > 0").drop("worker").collect()) == rows(waiting.collect())
    assert {r["worker"] for r in assignment} <= {f"consumer-thread-{i}" for i in range(3)}


def test_partitions_move_only_to_even_out_the_load():
    workers = ["a", "b", "c"]
    unread = {("t", i): n for i, n in enumerate([9, 7, 6, 5, 5, 4, 0, 0])}
    first = progress.balance(unread, workers)
    assert progress.balance(unread, workers, first) == first
    grown = unread | {("t", 0): 30}
    moved = progress.balance(grown, workers, first)
    loads = {w: sum(grown[p] for p in moved if moved[p] == w) for w in workers}
    assert all(loads[o] + grown[p] >= loads[moved[p]] for p in moved if grown[p] for o in workers)
    assert moved[("t", 0)] == first[("t", 0)]
    assert progress.balance({}, workers) == {}


def test_orders_are_published_once(spark, small):
    target = tempfile.mkdtemp(prefix="publish-")
    receipts = {r["o_orderkey"]: r for r in producer_jobs.publish_orders_job(spark, small, target).collect()}
    orders = table(small, "orders")
    assert len(receipts) == len(orders)
    ends: dict[int, int] = defaultdict(int)
    for r in table(small, "order_log"):
        ends[r["partition"]] = max(ends[r["partition"]], r["offset"] + 1)
    count = next(t["partition_count"] for t in table(small, "topic_catalog") if t["topic"] == "order")
    for order in sorted(orders, key=lambda o: o["o_orderkey"]):
        found = receipts[order["o_orderkey"]]
        key = order["o_custkey"] if order["o_custkey"] is None else f"cust-{order['o_custkey']:010d}"
        partition = order["o_orderkey"] % count if key is None else murmur2(key.encode()) % count
        assert (found["key"], found["partition"], found["offset"]) == (key, partition, ends[partition])
        ends[partition] += 1
    kinds = ", ".join(f"{name} {kind}" for name, kind in spark.read.parquet(f"{small}/orders.parquet").dtypes)
    values = spark.createDataFrame([(r["value"],) for r in receipts.values()], "value string")
    read = values.select(F.from_json("value", kinds).alias("o")).select("o.*")
    assert rows(read.collect()) == rows(spark.read.parquet(f"{small}/orders.parquet").collect())
    assert rows(producer_jobs.publish_orders_job(spark, small, target).collect()) == rows(receipts.values())


def test_complete_lines():
    content = b"\xef\xbb\xbfa\r\nb\r\rc\nd\xff\ne\r"
    assert list(complete_lines(content)) == [
        (0, 6, "a"), (6, 8, "b"), (8, 9, ""), (9, 11, "c"), (11, 14, None)
    ]
    assert list(complete_lines(content + b"\nf", 14)) == [(14, 17, "e")]
    assert list(complete_lines(b"")) == []


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_files_are_followed_by_byte_position(spark, request, folder):
    base, target = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="tail-")
    expected, broken, position = [], 0, defaultdict(int)
    for read in sorted(table(base, "file_snapshots"), key=lambda r: r["read_at"]):
        name, content = read["filename"], read["content"]
        at = position[name] = position[name] if len(content) >= position[name] else 0
        for piece in re.findall(rb"[^\r\n]*(?:\r\n|\r(?=[\s\S])|\n)", content[at:]):
            line = piece.rstrip(b"\r\n").removeprefix(b"\xef\xbb\xbf" if at == 0 else b"")
            try:
                expected.append((name, read["read_at"], at, line.decode()))
            except UnicodeDecodeError:
                broken += 1
            at += len(piece)
        position[name] = at
    sliced = _sliced_copy(base, 3, upto=2)
    stream_jobs.file_tail_job(spark, sliced, target, maxFilesPerTrigger="1")
    _sliced_copy(base, 3, into=sliced)
    found = stream_jobs.file_tail_job(spark, sliced, target, maxFilesPerTrigger="1")
    assert rows(found.select("filename", "read_at", "byte_start", "value").collect()) == rows(expected)
    quarantine = stream_jobs.read_batches(spark, f"{target}/out/quarantine")
    records = stream_jobs.read_batches(spark, f"{target}/out/records")
    assert (quarantine.count(), records.count()) == (broken, len(expected))
    if folder == "small":
        assert rows(stream_jobs.file_tail_job(spark, base).select(*found.columns).collect()) == rows(found.collect())
