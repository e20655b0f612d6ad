"""Changelog reductions and order joins against DuckDB queries of the expected result."""

from __future__ import annotations

import datetime

import pytest

from recordflow.operators import changelog, joins
from recordflow.plans import changelog_jobs as cj
from recordflow.plans import join_jobs as jj
from tests.oracle import assert_same

SCALES = ["medium", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_latest_address_by_key(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert assert_same(cj.latest_address_by_key(spark, base), base, cj.LATEST_ADDRESS_BY_KEY_SQL) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_compact_changelog(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert assert_same(cj.compact_changelog(spark, base), base, cj.COMPACT_CHANGELOG_SQL) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_address_history(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert assert_same(cj.address_history(spark, base), base, cj.ADDRESS_HISTORY_SQL) > 0


def test_address_history_small_buckets(spark, medium):
    rows = cj._addresses(spark, medium)
    out = changelog.history(rows, bucket_micros=60_000_000).select(
        "topic", "key", "version", "value", "valid_from", "valid_to", "offset"
    )
    assert_same(out, medium, cj.ADDRESS_HISTORY_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_address_table_as_of(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert assert_same(cj.address_table_as_of(spark, base), base, cj.ADDRESS_TABLE_AS_OF_SQL) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_order_join_table(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert assert_same(jj.order_join_table(spark, base), base, jj.ORDER_JOIN_TABLE_SQL) > 0


@pytest.mark.parametrize("width", [1_000_000, 600_000_000])
def test_order_join_table_small_buckets(spark, medium, width):
    out = joins.table_join(
        jj.orders(spark, medium), jj.addresses(spark, medium), bucket_micros=width
    )
    assert_same(out, medium, jj.ORDER_JOIN_TABLE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_order_join_unmatched(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert assert_same(jj.order_join_unmatched(spark, base), base, jj.ORDER_JOIN_UNMATCHED_SQL) > 0


def test_join_and_unmatched_cover_every_order(spark, medium):
    matched = jj.order_join_table(spark, medium).count()
    unmatched = jj.order_join_unmatched(spark, medium).count()
    assert matched + unmatched == jj.orders(spark, medium).count()


@pytest.mark.parametrize("scale", SCALES)
def test_asof_vs_current_diff(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert assert_same(jj.asof_vs_current_diff(spark, base), base, jj.ASOF_VS_CURRENT_DIFF_SQL) > 0


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("width, rows", [(joins.HOUR_MICROS, joins.SLICE_ROWS), (5_000_000, 2)])
def test_late_address_corrections(spark, scale, width, rows, request):
    base = request.getfixturevalue(scale)
    orders, addresses = jj.order_rows(spark, base), jj.address_rows(spark, base)
    out = joins.late_address_corrections(orders, addresses, bucket_micros=width, slice_rows=rows)
    assert_same(out, base, jj.ORDER_JOIN_CORRECTIONS_SQL)


def test_asof_vs_current_small_buckets(spark, medium):
    out = joins.asof_vs_current(
        jj.orders(spark, medium), jj.addresses(spark, medium), bucket_micros=5_000_000
    )
    assert_same(out, medium, jj.ASOF_VS_CURRENT_DIFF_SQL)


def test_corrections_join_only_orders_that_a_late_address_was_missing_for(spark, monkeypatch):
    columns = "key string, value string, topic string, partition int, offset long, timestamp timestamp"

    def row(key, value, offset, day, hour):
        return key, value, "made-up", 0, offset, datetime.datetime(2026, 1, day, hour)

    # Rows made up for the test, each delivered twice. The second and third of "a" arrive late, after those of "b" and "c".
    addresses = spark.createDataFrame(2 * [
        row("a", "first", 0, 1, 0), row("b", "other", 1, 1, 6), row("a", "late", 2, 1, 2),
        row(None, "nobody", 3, 1, 1), row("c", "other", 4, 3, 9), row("a", None, 5, 3, 8),
    ], columns)
    hours = [(1, 1), (1, 2), (1, 5), (1, 6), (2, 0), (3, 7), (3, 8), (3, 9)]
    orders = spark.createDataFrame(
        2 * [row("a", f"o{i}", i, *at) for i, at in enumerate(hours)]
        + [row("b", "o8", 8, 1, 3), row(None, "o9", 9, 1, 3), row("a", None, 10, 1, 3), row("", "o11", 11, 1, 3)], columns
    )
    joined, asof_join = [], joins.asof_join

    def counted(stream, table, **options):
        joined.append({r["offset"] for r in stream.select("offset").collect()})
        return asof_join(stream, table, **options)

    monkeypatch.setattr(joins, "asof_join", counted)
    found = {r["order_offset"]: (r["written_value"], r["value"]) for r in joins.late_address_corrections(orders, addresses).collect()}
    assert found == {
        1: ("o1 send to first", "o1 send to late"), 2: ("o2 send to first", "o2 send to late"), 6: ("o6 send to late", None),
    }
    assert joined == [{1, 2, 6}] * 2


@pytest.mark.parametrize("scale", SCALES)
def test_order_join_global(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert assert_same(jj.order_join_global(spark, base), base, jj.ORDER_JOIN_GLOBAL_SQL) > 0


def test_order_join_global_without_broadcast(spark, medium):
    out = joins.global_join(
        jj.orders(spark, medium), jj.addresses(spark, medium, "address_v2"), max_broadcast_rows=0
    )
    assert_same(out, medium, jj.ORDER_JOIN_GLOBAL_SQL)


@pytest.mark.parametrize("rows", [1, 3, 40])
def test_order_join_with_hot_slices_cut_finer(spark, medium, rows):
    out = joins.table_join(jj.orders(spark, medium), jj.addresses(spark, medium), slice_rows=rows)
    assert_same(out, medium, jj.ORDER_JOIN_TABLE_SQL)


@pytest.mark.parametrize("scale", ["medium", "odd"])
@pytest.mark.parametrize("rows,width", [(2, 60_000_000), (50, 3_600_000_000)])
def test_as_of_joins_over_repeated_deliveries(spark, scale, rows, width, request):
    base = request.getfixturevalue(scale)
    orders, addresses = jj.order_rows(spark, base), jj.address_rows(spark, base)
    out = joins.table_join(orders, addresses, slice_rows=rows, bucket_micros=width)
    assert_same(out, base, jj.ORDER_JOIN_TABLE_SQL)
    out = joins.asof_vs_current(orders, addresses, bucket_micros=width)
    assert_same(out, base, jj.ASOF_VS_CURRENT_DIFF_SQL)
    out = joins.table_join_unmatched(orders, addresses, bucket_micros=width)
    assert_same(out, base, jj.ORDER_JOIN_UNMATCHED_SQL)


def test_asof_vs_current_with_hot_slices_cut_finer(spark, odd):
    out = joins.asof_vs_current(jj.orders(spark, odd), jj.addresses(spark, odd))
    assert_same(out, odd, jj.ASOF_VS_CURRENT_DIFF_SQL)


def test_history_with_hot_slices_cut_finer(spark, odd):
    out = changelog.history(cj._addresses(spark, odd), slice_rows=1, offset_bucket=3).select(
        "topic", "key", "version", "value", "valid_from", "valid_to", "offset"
    )
    assert_same(out, odd, cj.ADDRESS_HISTORY_SQL)


def test_hot_key_is_spread_over_slices(spark):
    import datetime as dt

    from recordflow.operators.ordered import ADAPTIVE_BUCKET, with_adaptive_time_bucket
    from pyspark.sql import functions as F

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up rows: one key holds 3,000 rows within one hour, others a few each.
    rows = [("hot", start + dt.timedelta(seconds=i)) for i in range(3000)]
    rows += [(f"k{i}", start + dt.timedelta(seconds=i)) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, timestamp timestamp")
    sliced = with_adaptive_time_bucket(df, ["key"], F.col("timestamp"), coarse_micros=3_600_000_000, max_rows=100)
    sizes = sliced.groupBy("key", ADAPTIVE_BUCKET).count()
    assert sizes.where("key = 'hot'").count() >= 3000 // 200
    assert sizes.agg(F.max("count")).first()[0] <= 200
    assert sizes.where("key != 'hot'").agg(F.max("count")).first()[0] == 1
