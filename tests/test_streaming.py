"""Streaming jobs: equal to their batch counterparts, whatever the batch cuts, across restarts."""

from __future__ import annotations

import datetime
import glob
import os
import shutil
import tempfile

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from recordflow.plans import changelog_jobs as chj
from recordflow.plans import file_jobs as fj
from recordflow.plans import join_jobs as jj
from recordflow.plans import stream_jobs as sj
from tests.oracle import assert_same, rows

TABLES = ["topic_log", "order_log", "address_log", "file_snapshots", "source_positions", "topic_catalog",
          "group_commits", "outbox"]

COPY_SQL = """
SELECT key, value, 'stream_log_copy' AS topic, CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset", "timestamp"
FROM (SELECT DISTINCT * FROM topic_log WHERE topic = 'stream_log')
WHERE length(regexp_replace(value, '[\\x{10000}-\\x{10FFFF}]', 'xx', 'g')) > 5
"""
LOGS = "(SELECT * FROM topic_log UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM address_log)"
DEDUPE_SQL = f"""SELECT key, value, topic, CAST("partition" AS INTEGER), CAST("offset" AS BIGINT), "timestamp"
FROM (SELECT DISTINCT * FROM {LOGS})"""
COUNTS_SQL = f"""SELECT topic, CAST("partition" AS INTEGER), CAST(count(DISTINCT "offset") AS BIGINT),
CAST(max("offset") AS BIGINT), max("timestamp") FROM {LOGS} GROUP BY topic, "partition" """
FANIN_SQL = f"SELECT * FROM ({jj.ORDER_JOIN_TABLE_SQL}) UNION ALL SELECT * FROM ({jj.ORDER_JOIN_GLOBAL_SQL})"
FILE_SINK_SQL = """SELECT CAST("partition" AS INTEGER), CAST("offset" AS BIGINT), value
FROM (SELECT DISTINCT * FROM topic_log WHERE topic = 'test') WHERE value IS NOT NULL"""


def _sliced_copy(src: str, slices: int, upto: int | None = None, into: str | None = None) -> str:
    """A copy of the tables with the record logs and snapshots cut into time slices, one file each."""
    base = into or tempfile.mkdtemp(prefix="sliced-")
    for name in TABLES:
        path = os.path.join(src, f"{name}.parquet")
        table = pq.read_table(path)
        time_col = {"file_snapshots": "read_at"}.get(name, "timestamp")
        if name not in ("topic_log", "order_log", "address_log", "file_snapshots"):
            if not os.path.exists(os.path.join(base, f"{name}.parquet")):
                shutil.copy(path, os.path.join(base, f"{name}.parquet"))
            continue
        folder = os.path.join(base, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        times = table.column(time_col)
        lo, hi = pc.min(times).value, pc.max(times).value
        width = (hi - lo) // slices + 1
        for i in range(slices if upto is None else upto):
            out = os.path.join(folder, f"slice-{i:03d}.parquet")
            if os.path.exists(out):
                continue
            start, end = lo + i * width, lo + (i + 1) * width
            as_int = pc.cast(times, "int64")
            mask = pc.and_(pc.greater_equal(as_int, start), pc.less(as_int, end))
            pq.write_table(table.filter(mask), out)
            os.utime(out, (1_700_000_000 + i, 1_700_000_000 + i))
    return base


@pytest.fixture(scope="module")
def sliced(medium):
    return _sliced_copy(medium, 4)


def _result(job, spark, base, target=None, **options):
    return job(spark, base, target=target or tempfile.mkdtemp(prefix="stream-"), **options)


CASES = [
    (sj.stream_log_copy_job, COPY_SQL),
    (sj.stream_dedupe_records, DEDUPE_SQL),
    (sj.stream_partition_counts, COUNTS_SQL),
    (sj.order_join_table_job, jj.ORDER_JOIN_TABLE_SQL),
    (sj.order_join_global_job, jj.ORDER_JOIN_GLOBAL_SQL),
    (sj.order_join_fan_in_job, FANIN_SQL),
    (sj.stream_file_sink, FILE_SINK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_one_batch_equals_batch_result(spark, medium, job, sql):
    assert assert_same(_result(job, spark, medium), medium, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_many_batches_equal_batch_result(spark, medium, sliced, job, sql):
    assert assert_same(_result(job, spark, sliced, maxFilesPerTrigger="1"), medium, sql) > 0


def test_filter_processor_equals_copy_except_topic(spark, medium):
    copy = _result(sj.stream_log_copy_job, spark, medium).drop("topic")
    processed = _result(sj.stream_log_filter_job, spark, medium)
    assert {r.topic for r in processed.select("topic").distinct().collect()} == {"stream_log_filter"}
    assert rows(processed.drop("topic").collect()) == rows(copy.collect())


def test_address_table_stream_equals_batch_table(spark, medium, sliced):
    want = rows(chj.latest_address_by_key(spark, medium).collect())
    assert rows(_result(sj.address_table_stream, spark, medium).collect()) == want
    assert rows(_result(sj.address_table_stream, spark, sliced, maxFilesPerTrigger="1").collect()) == want


def test_file_source_stream_equals_replay(spark, medium, sliced):
    replay = rows(_result(fj.file_source_replay, spark, medium).collect())
    assert replay
    assert rows(_result(sj.stream_file_source, spark, medium).collect()) == replay
    assert rows(_result(sj.stream_file_source, spark, sliced, maxFilesPerTrigger="1").collect()) == replay


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[6:], ids=[c[0].__name__ for c in CASES[:4] + CASES[6:]])
def test_restart_continues_without_loss_or_repeats(spark, medium, job, sql):
    source = _sliced_copy(medium, 4, upto=2)
    target = tempfile.mkdtemp(prefix="restart-")
    job(spark, source, target=target, maxFilesPerTrigger="1").count()
    _sliced_copy(medium, 4, into=source)
    assert_same(job(spark, source, target=target, maxFilesPerTrigger="1"), medium, sql)


def test_live_arrival_differs_only_for_late_orders(spark, medium, sliced):
    exact = {(r.order_partition, r.order_offset): r.value for r in jj.order_join_table(spark, medium).collect()}
    one_batch = _result(sj.order_join_table_live_arrival, spark, medium).collect()
    assert {(r.order_partition, r.order_offset): r.value for r in one_batch} == exact
    live = _result(sj.order_join_table_live_arrival, spark, sliced, maxFilesPerTrigger="1").collect()
    assert len(live) >= 0.9 * len(exact)


def test_global_join_rebuilds_the_table_only_when_its_files_change(spark, medium, sliced):
    from recordflow.operators import joins
    from recordflow.sources.records import read_record_stream, read_records
    from recordflow.streaming import jobs
    from recordflow.streaming.runner import run_to_end

    order_files = sorted(glob.glob(os.path.join(sliced, "order_log.parquet", "*.parquet")))
    address_files = sorted(glob.glob(os.path.join(sliced, "address_log.parquet", "*.parquet")))
    early, late = address_files[:1], address_files
    calls = []

    def load_table():
        calls.append(1)
        paths = early if len(calls) <= 2 else late
        return read_records(spark, paths, topics=["address_v2"])

    target = tempfile.mkdtemp(prefix="global-")
    orders = read_record_stream(spark, os.path.join(sliced, "order_log.parquet"), maxFilesPerTrigger="1")
    run_to_end(jobs.start_global_join(orders, load_table, target, f"{target}/checkpoint"))
    got = rows(spark.read.parquet(f"{target}/order_join").drop("batch_id", "attempt").collect())

    def batch_result(files, table_paths):
        batch_orders = read_records(spark, files).distinct()
        return joins.global_join(batch_orders, read_records(spark, table_paths, topics=["address_v2"])).collect()

    want = rows(batch_result(order_files[:2], early) + batch_result(order_files[2:], late))
    assert len(calls) == len(order_files) and got == want


@pytest.mark.parametrize("live", [False, True])
def test_batches_left_half_written_are_written_again(spark, sliced, live):
    from recordflow.sources.records import read_record_stream
    from recordflow.streaming import jobs
    from recordflow.streaming.runner import read_batches, run_to_end

    results = []
    for broken in (False, True):
        target = tempfile.mkdtemp(prefix="attempts-")
        if broken:
            # Made-up remains of an attempt that stopped: rows of an earlier run without a success marker.
            shutil.copytree(os.path.join(earlier, "order_join", "batch_id=0"), os.path.join(target, "order_join", "batch_id=0"),
                            ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
        orders = read_record_stream(spark, os.path.join(sliced, "order_log.parquet"), maxFilesPerTrigger="1")
        addresses = read_record_stream(spark, os.path.join(sliced, "address_log.parquet"), maxFilesPerTrigger="1")
        run_to_end(jobs.start_table_join(orders, addresses.where("topic = 'address'"), target,
                                         f"{target}/checkpoint", live=live))
        results.append(rows(read_batches(spark, f"{target}/order_join").drop("batch_id").collect()))
        earlier = target
    assert results[0] and results[0] == results[1]


def _order_and_address_streams(spark, base):
    from recordflow.sources.records import read_record_stream

    orders, addresses = (
        read_record_stream(spark, os.path.join(base, f"{log}.parquet"), maxFilesPerTrigger="1")
        for log in ("order_log", "address_log")
    )
    return orders, addresses.where("topic = 'address'")


@pytest.mark.parametrize("live", [False, True])
def test_late_batches_read_only_the_state_of_their_keys(spark, small, live):
    """Batches of one order each: the last one reads no address file and touches a single key."""
    from recordflow.streaming import jobs
    from recordflow.streaming.runner import read_batches

    base, target = tempfile.mkdtemp(prefix="orders-"), tempfile.mkdtemp(prefix="state-")
    made_up = "SELECT 'k{0}' AS key, '{1}' AS value, '{2}' AS topic, 0 AS partition, {3}L AS offset, timestamp_seconds({4}L) AS timestamp"
    for i in range(3):
        spark.sql(made_up.format(0, f"home {i}", "address", i, 10 * i)).coalesce(1).write.mode("append").parquet(f"{base}/address_log.parquet")
    for i in range(4):
        spark.sql(made_up.format(0, f"order {i}", "order", i, 10 * i + 5)).coalesce(1).write.mode("append").parquet(f"{base}/order_log.parquet")
        query = jobs.start_table_join(*_order_and_address_streams(spark, base), target, f"{target}/checkpoint", live=live)
        query.awaitTermination()
    kept = query.lastProgress["stateOperators"][0]
    assert (kept["numRowsTotal"], kept["numRowsUpdated"], query.lastProgress["numInputRows"]) == (1, 0, 1)
    found = {r["order_offset"]: r["value"] for r in read_batches(spark, f"{target}/order_join").collect()}
    exact = {0: "order 0 send to home 0", 1: "order 1 send to home 1", 2: "order 2 send to home 2", 3: "order 3 send to home 2"}
    assert found == exact if not live else {1: found[1], 2: found[2], 3: found[3]} == {i: f"order {i} send to home 2" for i in (1, 2, 3)}


class _MapState(dict):
    """A map state of the store, kept in memory."""

    getValue, updateValue = dict.get, dict.__setitem__

    def exists(self):
        return bool(self)


def test_keys_of_a_group_are_matched_in_one_call_and_keep_their_own_state(monkeypatch):
    from types import SimpleNamespace

    from recordflow.streaming import keyed_state

    monkeypatch.setattr(keyed_state, "VERSIONS_A_ROW", 2)
    state, matcher = _MapState(), keyed_state.AsOfMatcher(live=False)
    matcher.init(SimpleNamespace(getMapState=lambda *schema: state))

    def batch(*rows):
        found = matcher.handleInputRows((7,), iter([(7, *row) for row in rows]), None)
        return {(r.key, r.order_offset): r.address for r in found}

    # Rows made up for the test: key, is an order, time, partition, offset, value.
    first = batch(
        ("a", False, 10, 0, 0, "a10"), ("b", True, 5, 0, 1, "order"), ("a", True, 10, 0, 2, "order"),
        ("b", False, 6, 0, 3, "b6"), ("a", False, 20, 0, 4, None), ("a", False, 30, 0, 5, "a30"), ("c", True, 9, 0, 6, "order"),
    )
    assert first == {("a", 2): "a10"}
    assert {key: len(held[0]) for key, held in state.items()} == {("a", 0): 2, ("a", 1): 1, ("b", 0): 1}
    assert batch(("a", False, 15, 0, 7, "a15"), ("a", False, 40, 0, 8, "a40")) == {}
    assert {key: len(held[0]) for key, held in state.items()} == {("a", 0): 2, ("a", 1): 2, ("a", 2): 1, ("b", 0): 1}
    orders = [("a", True, at, 0, at, "order") for at in (9, 19, 29, 39, 49)] + [("b", True, 7, 0, 7, "order")]
    assert batch(*orders) == {("a", 19): "a15", ("a", 39): "a30", ("a", 49): "a40", ("b", 7): "b6"}


@pytest.mark.parametrize("live", [False, True])
def test_table_join_of_rows_without_key_or_text_and_of_repeats(spark, small, live):
    from recordflow.sources.records import read_record_stream
    from recordflow.streaming import jobs
    from recordflow.streaming.runner import read_batches

    base, target = tempfile.mkdtemp(prefix="orders-"), tempfile.mkdtemp(prefix="odd-")
    columns = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
    at = [datetime.datetime(2026, 1, 1, hour) for hour in range(4)]
    # Made up for the test; each row is delivered twice.
    addresses = [("a", "home", "address", 0, 0, at[0]), (None, "nowhere", "address", 0, 1, at[0]),
                 ("b", None, "address", 0, 2, at[0]), ("", "empty", "address", 0, 3, at[0])]
    orders = [("a", "o0", "order", 0, 0, at[1]), ("a", None, "order", 0, 1, at[1]), (None, "o2", "order", 0, 2, at[1]),
              ("b", "o3", "order", 0, 3, at[1]), ("", "o4", "order", 0, 4, at[1]), ("A", "o5", "order", 0, 5, at[1])]
    spark.createDataFrame(addresses * 2, columns).write.parquet(f"{base}/address_log.parquet")
    spark.createDataFrame(orders * 2, columns).write.parquet(f"{base}/order_log.parquet")
    orders_in, addresses_in = (read_record_stream(spark, f"{base}/{log}.parquet") for log in ("order_log", "address_log"))
    jobs.start_table_join(orders_in, addresses_in, target, f"{target}/checkpoint", live=live).awaitTermination()
    found = read_batches(spark, f"{target}/order_join").collect()
    assert sorted((r["order_offset"], r["value"]) for r in found) == [(0, "o0 send to home"), (4, "o4 send to empty")]


def test_stored_state_is_read_from_its_latest_snapshot(spark, small):
    from recordflow.sources.records import read_record_stream, read_source_positions, read_stream_table
    from recordflow.schema import SNAPSHOT_SCHEMA
    from recordflow.streaming import jobs
    from recordflow.streaming.runner import read_batches, read_state, run_to_end

    sliced, target = _sliced_copy(small, 3), tempfile.mkdtemp(prefix="snapshots-")
    changes = read_record_stream(spark, os.path.join(sliced, "address_log.parquet"), maxFilesPerTrigger="1")
    run_to_end(jobs.start_table_updates(changes, f"{target}/table", f"{target}/table-checkpoint", snapshot_every=2))
    want = rows(chj.latest_address_by_key(spark, small).collect())
    assert rows(jobs.current_table(spark, f"{target}/table").collect()) == want
    read = read_state(spark, f"{target}/table").inputFiles()
    assert not any("/table/batch_id=0/" in f or "/table/batch_id=1/" in f for f in read)

    reads = read_stream_table(spark, os.path.join(sliced, "file_snapshots.parquet"), SNAPSHOT_SCHEMA, maxFilesPerTrigger="1")
    run_to_end(jobs.start_line_source(reads, read_source_positions(spark, small), f"{target}/out",
                                      f"{target}/out-checkpoint", snapshot_every=1))
    lines = read_batches(spark, f"{target}/out/lines").drop("batch_id")
    assert rows(lines.collect()) == rows(_result(fj.file_source_replay, spark, small).collect())


def test_redelivery_state_grows_with_gaps_not_records(spark):
    """Repeats within a batch, across batches and far below the newest offset; one range of offsets has no gap."""
    from recordflow.streaming import jobs
    from recordflow.streaming.keyed_state import OFFSET_RANGE, add_offsets

    merged = add_offsets(*(np.array(n) for n in ([0, 8], [3, 9], [3, 5, 7])))
    assert [m.tolist() for m in merged] == [[0, 5, 7], [4, 6, 9]]
    base, target = tempfile.mkdtemp(prefix="deliveries-"), tempfile.mkdtemp(prefix="once-")
    made_up = "SELECT string(id % 7) AS key, CAST(NULL AS string) AS value, 't' AS topic, 0 AS partition, id AS offset, timestamp_micros(id) AS timestamp FROM range({0}, {1})"
    batches = [(0, 3000), (2000, 6000), (OFFSET_RANGE - 2, OFFSET_RANGE + 2), (0, 6001)]
    for begin, end in batches:
        spark.sql(made_up.format(begin, end)).coalesce(1).write.mode("append").parquet(f"{base}/log")
        stream = spark.readStream.schema(spark.read.parquet(f"{base}/log").schema).parquet(f"{base}/log")
        query = jobs.start_dedupe(stream, f"{target}/out", f"{target}/checkpoint")
        query.awaitTermination()
    found = [r["offset"] for r in spark.read.parquet(f"{target}/out").collect()]
    assert sorted(found) == sorted({o for b, e in batches for o in range(b, e)})
    assert [op["numRowsTotal"] for op in query.lastProgress["stateOperators"]] == [2]
