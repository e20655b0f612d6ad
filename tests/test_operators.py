"""Operators on small hand-built records, including the odd cases each rule is about."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.functions import longer_than, utf8_bytes, utf8_text, utf16_length
from recordflow.operators import changelog, joins, processing, records, routing
from recordflow.schema import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _records(spark, rows, topic):
    data = [(k, v, topic, 0, o, _at(t)) for o, t, k, v in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


# Made-up address changelog and orders: (offset, seconds, key, value).
ADDRESSES = [(0, 10, "u1", "Seoul"), (1, 10, "u2", "Busan"), (2, 30, "u1", "Jeju"),
             (3, 40, "u2", None), (4, 45, None, "Nowhere"), (5, 60, "u3", "Daegu")]
ORDERS = [(0, 5, "u1", "pen"), (1, 20, "u1", "phone"), (2, 25, "u2", "book"), (3, 30, "u1", "desk"),
          (4, 50, "u2", "lamp"), (5, 55, "u3", "cup"), (6, 70, None, "hat"), (7, 80, "u1", None),
          (8, 90, "u4", "bag")]


@pytest.fixture()
def addresses(spark):
    return _records(spark, ADDRESSES, "address")


@pytest.fixture()
def orders(spark):
    return _records(spark, ORDERS, "order")


def test_latest_by_key_applies_deletes_after_choosing(addresses):
    got = {(r.key, r.value) for r in changelog.latest_by_key(addresses).collect()}
    assert got == {("u1", "Jeju"), ("u3", "Daegu")}
    compacted = {(r.key, r.value) for r in changelog.compact(addresses).collect()}
    assert compacted == {("u1", "Jeju"), ("u2", None), ("u3", "Daegu")}


def test_higher_offset_wins_over_older_timestamp(spark):
    rows = _records(spark, [(0, 50, "k", "first"), (1, 10, "k", "late but newer")], "address")
    assert [r.value for r in changelog.latest_by_key(rows).collect()] == ["late but newer"]


def test_multi_partition_key_uses_time_order(spark):
    data = [("k", "p0-late", "address", 0, 9, _at(10)), ("k", "p1-new", "address", 1, 2, _at(20))]
    rows = spark.createDataFrame(data, RECORD_SCHEMA)
    assert [r.value for r in changelog.latest_by_key(rows).collect()] == ["p1-new"]


@pytest.mark.parametrize("width", [1_000_000, 3_600_000_000])
def test_asof_join_rules(orders, addresses, width):
    got = {r.order_offset: r.value for r in joins.table_join(orders, addresses, bucket_micros=width).collect()}
    assert got == {1: "phone send to Seoul", 2: "book send to Busan", 3: "desk send to Jeju"}
    reasons = {r.order_offset: r.reason for r in joins.table_join_unmatched(orders, addresses).collect()}
    assert reasons == {0: "no_address_yet", 4: "address_deleted", 5: "no_address_yet", 6: "null_key",
                       7: "null_value", 8: "unknown_key"}


def test_global_join_uses_final_table(spark, orders, addresses):
    got = {r.order_offset: r.value for r in joins.global_join(orders, addresses).collect()}
    assert got == {0: "pen send to Jeju", 1: "phone send to Jeju", 3: "desk send to Jeju", 5: "cup send to Daegu"}
    fan_in = records.merge(joins.table_join(orders, addresses), joins.global_join(orders, addresses))
    assert fan_in.count() == 7
    assert fan_in.where(F.col("value") == "desk send to Jeju").count() == 2


def test_initial_state_precedes_every_record(spark, orders, addresses):
    state = spark.createDataFrame([("u4", "Ulsan", _at(100), 0, 99)],
                                  "key string, value string, timestamp timestamp, partition int, offset bigint")
    got = {r.order_offset: r.value for r in joins.table_join(orders, addresses, initial=state).collect()}
    assert got[8] == "bag send to Ulsan"


def test_length_filter_counts_utf16_units(spark):
    # Made-up values around the five-unit boundary.
    values = ["12345", "123456", "가나다라마", "😀😀😀", "      ", "", None, "éée"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    lengths = {r.value: r.n for r in df.select("value", utf16_length(F.col("value")).alias("n")).collect()}
    assert lengths == {"12345": 5, "123456": 6, "가나다라마": 5, "😀😀😀": 6, "      ": 6, "": 0, None: None,
                       "éée": 5}
    kept = {r.value for r in df.where(longer_than(F.col("value"))).collect()}
    assert kept == {"123456", "😀😀😀", "      "}
    assert records.filter_records(df, F.col("value").startswith("1")).count() == 2


def test_pinned_and_default_routing(spark):
    keys = ["", "a", "21", "abc", "abcd", "foobar", "a-little-bit-long-string", "가", "messageKey", "message-key", None]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, request_id bigint")
    part, err = routing.route_pinned(3)
    got = {r.key: (r.p, r.e) for r in df.select("key", part.alias("p"), err.alias("e")).collect()}
    expected_of_3 = {"": 0, "a": 1, "21": 0, "abc": 0, "abcd": 2, "foobar": 0, "a-little-bit-long-string": 2,
                     "가": 0, "messageKey": 2}
    for k, p in expected_of_3.items():
        assert got[k] == (p, None)
    assert got["message-key"] == (0, None)
    assert got[None] == (None, "Need Message Key")
    default = df.select("key", routing.route_default(df, 8, F.col("request_id")).alias("p")).collect()
    expected_of_8 = {"": 1, "a": 4, "21": 4, "abc": 3, "abcd": 4, "foobar": 6, "a-little-bit-long-string": 0,
                     "가": 7, "messageKey": 7, "message-key": 6}
    for r in default:
        if r.key is not None:
            assert r.p == expected_of_8[r.key]
        else:
            assert 0 <= r.p < 8


def test_to_records_and_projection(spark):
    src = spark.createDataFrame([(1, "x"), (2, None)], "id bigint, text string")
    recs = records.to_records(src, "test", F.col("text"), key=F.col("id"))
    assert recs.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert sorted((r.key, r.value) for r in recs.collect()) == [("1", "x"), ("2", None)]
    assert records.project_values(recs).columns == ["value"]


def test_encode_then_decode_round_trip(spark):
    # Made-up strings with emoji, Hangul, combining marks and line breaks.
    values = ["", "plain", "가나다", "😀 and é", "line\nbreak\ttab", None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    back = df.select("value", utf8_text(utf8_bytes(F.col("value"))).alias("back")).collect()
    assert all(r.value == r.back for r in back)
    raw = spark.createDataFrame([(b"x\xffy",)], "data binary")
    assert raw.select(utf8_text(F.col("data")).alias("t")).first().t == "x�y"


def test_decode_replaces_each_invalid_sequence_like_the_deserializer(spark):
    # Made-up byte strings: truncated, overlong, surrogate, out-of-range and stray bytes.
    cases = [
        b"abc", b"\xff", b"a\xc3", b"\xe2\x82", b"\xe2\x82x", b"\xf0\x9f\x98", b"\xed\xa0\x80",
        b"\xc0\xaf", b"\xf4\x90\x80\x80", b"\xf0\x9f\x98\x80", b"\xef\xbb\xbfhi", b"", b"\x80\x80",
        b"\xe0\x80\xaf", b"\xf8\x88\x80\x80\x80", None,
    ]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, data binary")
    got = {r.i: r.t for r in df.select("i", utf8_text(F.col("data")).alias("t")).collect()}
    for i, c in enumerate(cases):
        assert got[i] == (None if c is None else c.decode("utf-8", errors="replace")), c


class _Splitter(processing.RecordProcessor):
    """Forwards one record per comma-separated part and a final count on close."""

    def setup(self):
        self.seen = 0

    def process(self, key, value):
        self.seen += 1
        for part in (value or "").split(","):
            if part:
                yield key, part

    def close(self):
        yield "count", str(self.seen)


def test_record_processor_hooks(spark):
    df = _records(spark, [(0, 1, "a", "x,y"), (1, 2, "b", ""), (2, 3, None, "z")], "t").coalesce(1)
    out = processing.process_records(df, _Splitter).collect()
    forwarded = sorted(((r.key, r.value, r.offset) for r in out if r.key != "count"), key=repr)
    assert forwarded == sorted([(None, "z", 2), ("a", "x", 0), ("a", "y", 0)], key=repr)
    assert [r.value for r in out if r.key == "count"] == ["3"]


def test_map_values_runs_action_on_every_value(spark):
    df = spark.createDataFrame([(i, f"v{i}" if i % 5 else None) for i in range(100)], "id int, value string")
    out = processing.map_values(df, lambda v: None if v is None else v.upper(), parallelism=4).collect()
    assert {r.id: r.value for r in out} == {i: (f"V{i}" if i % 5 else None) for i in range(100)}


def _previous(name, batches):
    last = {}
    for batch in batches:
        prev = []
        for p, o in zip(batch["partition"], batch["offset"]):
            prev.append(last.get(p))
            last[p] = o
        yield pd.DataFrame({"worker": name, "partition": batch["partition"], "offset": batch["offset"],
                            "previous_offset": pd.array(prev, dtype="Int64")})


def test_process_ordered_sees_offsets_in_order(spark):
    rows = [("k", "v", "t", p, o, _at(o)) for p in range(5) for o in range(0, 400, 7)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA).repartition(9)
    out = processing.process_ordered(
        df, _previous, "worker string, partition int, offset bigint, previous_offset bigint"
    ).collect()
    assert len(out) == len(rows)
    owners = {}
    for r in out:
        owners.setdefault(r.partition, set()).add(r.worker)
        assert r.previous_offset == (None if r.offset == 0 else r.offset - 7)
    assert all(len(w) == 1 for w in owners.values())
    assert {w for ws in owners.values() for w in ws} <= {f"consumer-thread-{i}" for i in range(3)}


def test_process_runs_hands_over_rising_offsets(spark):
    def count(name, batches):
        seen = [o for b in batches for o in b.column("offset").to_pylist()]
        columns = [pa.array([name]), pa.array([len(seen)]), pa.array([seen == sorted(seen)])]
        yield pa.RecordBatch.from_arrays(columns, ["worker", "records", "rising"])

    rows = [("k", "v", t, p, o, _at(o)) for t in ("a", "b") for p in (0, 1, 2, 3) for o in range(300)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA).repartition(5)
    runs = processing.process_runs(df, count, "worker string, records bigint, rising boolean").collect()
    assert all(r.rising for r in runs) and sum(r.records for r in runs) == len(rows)
    assert len(runs) == 5 * 8 and {r.worker for r in runs} == {f"consumer-thread-{i}" for i in range(3)}
    empty = processing.process_runs(df.limit(0), count, "worker string, records bigint, rising boolean")
    assert empty.count() == 0


def test_broadcast_only_under_both_limits(spark, capsys):
    from recordflow.operators.sizing import broadcast_if_small, estimated_size

    df = spark.createDataFrame([("k", "x" * 100), ("k2", None)], "key string, value string")
    assert estimated_size(df) == (2, 1 + 100 + 2)

    def hinted(d):
        capsys.readouterr()
        d.explain(extended=True)
        return "strategy=broadcast" in capsys.readouterr().out

    assert hinted(broadcast_if_small(df))
    assert not hinted(broadcast_if_small(df, max_rows=1))
    assert not hinted(broadcast_if_small(df, max_bytes=50))
