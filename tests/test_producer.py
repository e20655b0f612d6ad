"""Send jobs and re-routing, checked with plain-Python routing and offset rules."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from recordflow.plans import producer_jobs as pj
from recordflow.sinks.tables import read_current
from tests.brute import murmur2, table

SCALES = ["medium", "odd"]


def _context(base):
    counts = {r["topic"]: r["partition_count"] for r in table(base, "topic_catalog")}
    ends = {}
    for r in table(base, "topic_log"):
        k = (r["topic"], r["partition"])
        ends[k] = max(ends.get(k, -1), r["offset"])
    return counts, {k: v + 1 for k, v in ends.items()}


def _check_offsets(receipts, ends):
    by_part = {}
    for r in receipts:
        by_part.setdefault((r.topic, r.partition), []).append((r.request_id, r.offset))
    for part, got in by_part.items():
        got.sort()
        start = ends.get(part, 0)
        assert [o for _, o in got] == list(range(start, start + len(got))), part


@pytest.mark.parametrize("scale", SCALES)
def test_producer_send_job(spark, scale, request):
    base = request.getfixturevalue(scale)
    counts, ends = _context(base)
    outbox = {r["request_id"]: r for r in table(base, "outbox")}
    target = tempfile.mkdtemp(prefix="send-")
    receipts = pj.producer_send_job(spark, base, target).collect()
    assert len(receipts) == len(outbox)
    for r in receipts:
        src = outbox[r.request_id]
        assert (r.topic, r.key, r.value) == (src["topic"], src["key"], src["value"])
        n = counts[r.topic]
        if r.key is not None:
            assert r.partition == murmur2(r.key.encode("utf-8")) % n
        else:
            assert 0 <= r.partition < n
    _check_offsets(receipts, ends)
    again = pj.producer_send_job(spark, base, target).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, receipts))
    assert spark.read.parquet(os.path.join(target, "records")).count() == len(outbox)


def test_keyless_routing_is_repeatable(spark, medium):
    a = pj.producer_send_job(spark, medium).collect()
    b = pj.producer_send_job(spark, medium).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("scale", SCALES)
def test_producer_pinned_send_job(spark, scale, request):
    base = request.getfixturevalue(scale)
    counts, ends = _context(base)
    outbox = {r["request_id"]: r for r in table(base, "outbox")}
    target = tempfile.mkdtemp(prefix="pinned-")
    rows = pj.producer_pinned_send_job(spark, base, target).collect()
    assert len(rows) == len(outbox)
    accepted = []
    for r in rows:
        key = outbox[r.request_id]["key"]
        if key is None:
            assert (r.error, r.partition, r.offset) == ("Need Message Key", None, None)
        elif key == "message-key":
            assert (r.error, r.partition) == (None, 0)
            accepted.append(r)
        else:
            assert (r.error, r.partition) == (None, murmur2(key.encode("utf-8")) % counts[r.topic])
            accepted.append(r)
    _check_offsets(accepted, ends)
    figures = spark.read.parquet(os.path.join(target, "counts")).collect()[0]
    assert (figures.accepted, figures.rejected) == (len(accepted), len(rows) - len(accepted))
    written = spark.read.parquet(os.path.join(target, "records"))
    assert written.where("key IS NULL").count() == 0
    pj.producer_pinned_send_job(spark, base, target).count()
    assert spark.read.parquet(os.path.join(target, "records")).count() == len(accepted)


def test_offsets_with_small_id_ranges(spark):
    from recordflow.operators.routing import assign_offsets

    rows = [("t", p, rid) for rid in range(500) for p in [rid % 3]]
    df = spark.createDataFrame(rows, "topic string, partition int, request_id bigint")
    ends = spark.createDataFrame([("t", 0, 100), ("t", 2, 7)], "topic string, partition int, end_offset bigint")
    got = assign_offsets(df, ends, "request_id", id_bucket=13).orderBy("request_id").collect()
    seen = {0: 100, 1: 0, 2: 7}
    for r in got:
        assert r.offset == seen[r.partition]
        seen[r.partition] += 1
    assert len(got) == 500


@pytest.mark.parametrize("scale", SCALES)
def test_route_records_to_partitions(spark, scale, request):
    base = request.getfixturevalue(scale)
    got = pj.route_records_to_partitions(spark, base).collect()
    positions = {(r["partition"], r["offset"]) for r in table(base, "topic_log") if r["topic"] == "stream_log"}
    assert len(got) == len(positions)
    for r in got:
        if r.key is not None:
            assert r.new_partition == murmur2(r.key.encode("utf-8")) % 12
        else:
            assert 0 <= r.new_partition < 12
    again = {(r.partition, r.offset): r.new_partition for r in pj.route_records_to_partitions(spark, base).collect()}
    assert again == {(r.partition, r.offset): r.new_partition for r in got}


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_outcomes(spark, scale, request):
    base = request.getfixturevalue(scale)
    counts, ends = _context(base)
    outbox = {r["request_id"]: r for r in table(base, "outbox")}
    found = pj.delivery_outcomes(spark, base).collect()
    assert sorted(r.request_id for r in found) == sorted(outbox)
    sent, failed = Counter(), Counter()
    for r in found:
        key, topic = outbox[r.request_id]["key"], outbox[r.request_id]["topic"]
        error = "Need Message Key" if key is None else None if topic in counts else "Unknown Topic"
        assert (r.topic, r.error) == (topic, error)
        (failed if error else sent)[topic] += 1
        if error:
            assert r.partition is None and r.offset is None
        else:
            assert r.partition == (0 if key == "message-key" else murmur2(key.encode()) % counts[topic])
    assert all((r.topic_sent, r.topic_failed) == (sent[r.topic], failed[r.topic]) for r in found)
    _check_offsets([r for r in found if not r.error], ends)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_log_repartition_job(spark, scale, request):
    base = request.getfixturevalue(scale)
    rows = {(r["partition"], r["offset"]): r for r in table(base, "topic_log") if r["topic"] == "stream_log"}
    newest, moved = {}, {}
    for (part, offset), r in sorted(rows.items()):
        newest[part] = max(newest.get(part, r["timestamp"]), r["timestamp"])
        new = part % 12 if r["key"] is None else murmur2(r["key"].encode()) % 12
        moved.setdefault(new, []).append((newest[part], part, offset))
    latest = {}
    for c in table(base, "group_commits"):
        if c["topic"] == "stream_log":
            at = latest.setdefault(c["group_id"], {})
            at[c["partition"]] = max(at.get(c["partition"], (c["committed_at"], -1)), (c["committed_at"], c["next_offset"]))
    want = []
    for group, at in latest.items():
        for new in range(12):
            order = sorted(moved.get(new, []))
            unread = [i for i, (_, p, o) in enumerate(order) if p not in at or o >= at[p][1]]
            want.append((group, new, unread[0] if unread else len(order), len(unread)))
    target = tempfile.mkdtemp(prefix="repartition-")
    got = pj.stream_log_repartition_job(spark, base, target)
    assert got.columns == ["group_id", "partition", "next_offset", "unread"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert read_current(spark, os.path.join(target, "records")).count() == len(rows)
