"""Log scans, profiles and consumer progress against DuckDB queries of the expected result."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from recordflow.operators import profiling
from recordflow.plans import consumer_jobs as cj
from recordflow.plans import log_jobs as lj
from recordflow.schema import RECORD_SCHEMA
from recordflow.sinks.tables import current_version, read_current, replace_table
from tests.oracle import assert_same, duck

SCALES = ["medium", "odd"]

CASES = [
    (lj.scan_records, lj.SCAN_RECORDS_SQL),
    (lj.scan_partitions, lj.SCAN_PARTITIONS_SQL),
    (lj.format_records, lj.FORMAT_RECORDS_SQL),
    (lj.value_utf16_lengths, lj.VALUE_UTF16_LENGTHS_SQL),
    (lj.encode_records, lj.ENCODE_RECORDS_SQL),
    (lj.records_for_key, lj.RECORDS_FOR_KEY_SQL),
    (lj.dedupe_redelivered_records, lj.DEDUPE_REDELIVERED_RECORDS_SQL),
    (lj.read_positions, lj.READ_POSITIONS_SQL),
    (lj.topic_admin_listing, lj.TOPIC_ADMIN_LISTING_SQL),
    (lj.offset_continuity_check, lj.OFFSET_CONTINUITY_CHECK_SQL),
    (lj.late_record_report, lj.LATE_RECORD_REPORT_SQL),
    (lj.partition_skew_report, lj.PARTITION_SKEW_REPORT_SQL),
    (lj.hot_keys, lj.HOT_KEYS_SQL),
    (lj.validate_records, lj.VALIDATE_RECORDS_SQL),
    (cj.committed_positions, cj.COMMITTED_POSITIONS_SQL),
    (cj.unread_records, cj.UNREAD_RECORDS_SQL),
    (cj.consumer_lag, cj.CONSUMER_LAG_SQL),
    (cj.consumer_delay_history, cj.CONSUMER_DELAY_HISTORY_SQL),
    (cj.positions_for_time, cj.POSITIONS_FOR_TIME_SQL),
    (cj.consumer_log_job, cj.CONSUMER_LOG_JOB_SQL),
    (cj.worker_pool_consumer_job, cj.WORKER_POOL_CONSUMER_JOB_SQL),
    (cj.multi_reader_consumer_job, cj.MULTI_READER_CONSUMER_JOB_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_expected_sql(spark, scale, job, sql, request):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", SCALES)
def test_late_records_small_offset_buckets(spark, scale, request):
    base = request.getfixturevalue(scale)
    for source in (lj.records(spark, base), lj.logs(spark, base)):
        out = profiling.late_records(source, offset_bucket=7)
        assert assert_same(out, base, lj.LATE_RECORD_REPORT_SQL) > 0


def _murmur2(data: bytes) -> int:
    m = 0x5BD1E995
    h = (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    rest, at = len(data) % 4, blocks * 4
    if rest == 3:
        h ^= data[at + 2] << 16
    if rest >= 2:
        h ^= data[at + 1] << 8
    if rest >= 1:
        h ^= data[at]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h & 0x7FFFFFFF


@pytest.mark.parametrize("scale", SCALES)
def test_key_hash_matches_plain_python(spark, scale, request):
    base = request.getfixturevalue(scale)
    got = lj.key_hash(spark, base).collect()
    keys = duck(base, "SELECT DISTINCT key FROM (SELECT key FROM topic_log UNION ALL SELECT key FROM order_log "
                      "UNION ALL SELECT key FROM address_log UNION ALL SELECT key FROM outbox) WHERE key IS NOT NULL")
    assert len(got) == len(keys)
    assert all(r.hash == _murmur2(r.key.encode("utf-8")) for r in got)


def test_key_hash_vectors(spark):
    checks = {"": 275646681, "a": 584102524, "abc": 479470107, "messageKey": 449195783,
              "message-key": 507052774, "가": 1907727495}
    df = spark.createDataFrame([(k,) for k in checks] + [(None,)], "key string")
    got = {r.key: r.hash for r in profiling.key_hashes(df).collect()}
    assert got == checks


@pytest.mark.parametrize("scale", SCALES)
def test_near_duplicate_keys_brute_force(spark, scale, request):
    base = request.getfixturevalue(scale)
    keys = [r[0] for r in duck(base, "SELECT DISTINCT key FROM (SELECT key FROM topic_log UNION ALL SELECT key FROM order_log "
                                     "UNION ALL SELECT key FROM address_log UNION ALL SELECT key FROM outbox) WHERE key IS NOT NULL")]
    white = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680] + list(range(0x2000, 0x200B))
                    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    groups: dict[str, list[str]] = {}
    for k in keys:
        groups.setdefault(k.strip(white).lower(), []).append(k)
    want = {n: sorted(v, key=lambda s: [ord(c) for c in s]) for n, v in groups.items() if len(v) > 1}
    got = {r.normal_key: list(r.variants) for r in lj.near_duplicate_keys(spark, base).collect()}
    assert got == want
    assert all(r.variant_count == len(r.variants) for r in lj.near_duplicate_keys(spark, base).collect())


@pytest.mark.parametrize("scale", SCALES)
def test_repartition_key_movement_brute_force(spark, scale, request):
    base = request.getfixturevalue(scale)
    rows = duck(base, "SELECT DISTINCT r.topic, r.\"partition\", r.\"offset\", r.key, c.partition_count FROM "
                      "(SELECT * FROM topic_log UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM address_log) r "
                      "JOIN topic_catalog c ON r.topic = c.topic WHERE r.key IS NOT NULL")
    want: dict[str, dict] = {}
    for topic, _, _, key, n in rows:
        h = _murmur2(key.encode("utf-8"))
        w = want.setdefault(topic, {"n": n, "keys": set(), "moved_keys": set(), "records": 0, "moved": 0})
        w["keys"].add(key)
        w["records"] += 1
        if h % n != h % (2 * n):
            w["moved_keys"].add(key)
            w["moved"] += 1
    got = {r.topic: r for r in lj.repartition_key_movement(spark, base).collect()}
    assert set(got) == set(want)
    for topic, w in want.items():
        g = got[topic]
        assert (g.partition_count, g.new_count, g.keys, g.keys_moved, g.records_moved) == (
            w["n"], 2 * w["n"], len(w["keys"]), len(w["moved_keys"]), w["moved"])
        assert math.isclose(g.moved_share, w["moved"] / w["records"])


@pytest.mark.parametrize("scale", SCALES)
def test_routing_mismatch_brute_force(spark, scale, request):
    base = request.getfixturevalue(scale)
    rows = duck(base, "SELECT DISTINCT r.topic, r.\"partition\", r.\"offset\", r.key, c.partition_count FROM "
                      "(SELECT * FROM topic_log UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM address_log) r "
                      "JOIN topic_catalog c ON r.topic = c.topic WHERE r.key IS NOT NULL")
    want = sorted((t, p, o, k, _murmur2(k.encode()) % n) for t, p, o, k, n in rows if _murmur2(k.encode()) % n != p)
    got = sorted(tuple(r) for r in lj.routing_mismatch_check(spark, base).collect())
    assert got == want and want


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_keys_within_five_percent(spark, scale, request):
    base = request.getfixturevalue(scale)
    exact = dict(duck(base, "SELECT topic, count(DISTINCT key) FROM (SELECT * FROM topic_log UNION ALL "
                            "SELECT * FROM order_log UNION ALL SELECT * FROM address_log) GROUP BY topic"))
    got = {r.topic: r.distinct_keys for r in lj.approx_distinct_keys(spark, base).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert (got[t] == 0) if n == 0 else abs(got[t] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_bounds(spark, scale, request):
    base = request.getfixturevalue(scale)
    lengths: dict[str, list[int]] = {}
    values = duck(base, "SELECT DISTINCT topic, \"partition\", \"offset\", value FROM (SELECT * FROM topic_log "
                        "UNION ALL SELECT * FROM order_log UNION ALL SELECT * FROM address_log) "
                        "WHERE value IS NOT NULL")
    for topic, _, _, value in values:
        lengths.setdefault(topic, []).append(len(value.encode("utf-16-be")) // 2)
    got = {r.topic: r for r in lj.approx_value_length_quantiles(spark, base).collect()}
    assert set(got) == set(lengths)
    for topic, ls in lengths.items():
        ls.sort()
        n = len(ls)
        for q, v in ((0.5, got[topic].p50), (0.9, got[topic].p90), (0.99, got[topic].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert ranks, (topic, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_heavy_keys_bounds(spark, scale, request):
    base = request.getfixturevalue(scale)
    rows = duck(base, "SELECT topic, key, count(*) FROM (SELECT DISTINCT * FROM (SELECT * FROM topic_log UNION ALL "
                      "SELECT * FROM order_log UNION ALL SELECT * FROM address_log)) GROUP BY ALL")
    totals: dict[str, int] = {}
    exact: dict[tuple, int] = {}
    for t, k, c in rows:
        totals[t] = totals.get(t, 0) + c
        if k is not None:
            exact[(t, k)] = c
    got = {(r.topic, r.key): r.est_records for r in lj.approx_heavy_keys(spark, base).collect()}
    for (t, k), c in exact.items():
        if c >= 0.01 * totals[t]:
            assert (t, k) in got
    for (t, k), est in got.items():
        assert exact[(t, k)] >= 0.009 * totals[t]
        assert abs(est - exact[(t, k)]) <= 0.001 * totals[t]


def test_heavy_keys_with_few_counters_keeps_error_bound(spark, medium):
    from recordflow.operators.sketches import heavy_keys

    recs = lj.records(spark, medium).repartition(16)
    rows = {(r.topic, r.key): r.est_records for r in heavy_keys(recs, support=0.05, counters=40).collect()}
    exact = {(r.topic, r.key): r["count"] for r in recs.groupBy("topic", "key").count().collect()}
    totals = {r.topic: r["count"] for r in recs.groupBy("topic").count().collect()}
    for (t, k), c in exact.items():
        if k is not None and c >= 0.05 * totals[t]:
            assert (t, k) in rows
    for (t, k), est in rows.items():
        assert exact[(t, k)] - totals[t] / 41 <= est <= exact[(t, k)]


def test_validate_records_writes_clean_and_quarantine(spark, tmp_path):
    import datetime as dt

    from recordflow.schema import CATALOG_SCHEMA, RECORD_SCHEMA

    base = str(tmp_path / "tables")
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    created = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up catalog and records: one clean record delivered twice, one row per rule broken.
    spark.createDataFrame(
        [("t", 2, "delete", created)], CATALOG_SCHEMA
    ).write.parquet(f"{base}/topic_catalog.parquet")
    rows = [
        ("k", "ok", "t", 0, 1, ts), ("k", "ok", "t", 0, 1, ts),
        ("k", "x", "nope", 0, 1, ts),
        ("k", "x", "t", 2, 1, ts), ("k", "x", "t", None, 1, ts), ("k", "x", "t", -1, 2, ts),
        ("k", "x", "t", 1, -5, ts), ("k", "x", "t", 1, None, ts),
        ("k", "x", "t", 1, 7, None),
        ("k", "a", "t", 1, 9, ts), ("k", "b", "t", 1, 9, ts),
    ]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{base}/topic_log.parquet")
    for name in ("order_log", "address_log"):
        spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{base}/{name}.parquet")

    target = str(tmp_path / "validated")
    got = {tuple(r) for r in lj.validate_records(spark, base, target).collect()}
    assert got == {
        ("nope", 0, 1, "unknown_topic"),
        ("t", 2, 1, "bad_partition"), ("t", None, 1, "bad_partition"), ("t", -1, 2, "bad_partition"),
        ("t", 1, -5, "bad_offset"), ("t", 1, None, "bad_offset"),
        ("t", 1, 7, "null_timestamp"),
        ("t", 1, 9, "conflict"),
    }
    version = current_version(spark, target)
    kept = [tuple(r) for r in lj.clean_records(spark, version).collect()]
    assert kept == [("k", "ok", "t", 0, 1, ts.replace(tzinfo=None))]
    bad_rows = lj.quarantined_records(spark, version)
    assert bad_rows.count() == 9 and bad_rows.where(F.size("reasons") == 0).count() == 0


def test_vectorized_hash_equals_sql_expression(spark, medium):
    import random

    from recordflow.functions.hashing import key_hash, key_hash_sql

    random.seed(7)
    # Made-up keys of every length class, including one far longer than the rest.
    keys = ["".join(random.choice("ab가😀 \t\né") for _ in range(random.randint(0, 60))) for _ in range(3000)]
    keys += ["", "x" * 5000, None]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(5)
    both = df.select("key", key_hash(F.col("key")).alias("a"), key_hash_sql(F.col("key")).alias("b"))
    rows = both.collect()
    assert all(r.a == r.b for r in rows)
    assert all(r.a == _murmur2(r.key.encode("utf-8")) for r in rows if r.key is not None)
    logs = lj.logs(spark, medium).select(key_hash(F.col("key")).alias("a"), key_hash_sql(F.col("key")).alias("b"))
    assert logs.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


@pytest.mark.parametrize("job", [cj.consumer_log_job, cj.worker_pool_consumer_job, cj.multi_reader_consumer_job],
                         ids=lambda j: j.__name__)
def test_consumer_jobs_resume_without_repeats(spark, medium, job):
    import os
    import shutil
    import tempfile

    target = tempfile.mkdtemp(prefix="consumer-")
    assert job(spark, medium, target).count() > 0
    assert job(spark, medium, target).count() == 0
    # A stop after the output was written but before the commits were stored:
    # a fresh target holding only the written output.
    stopped = tempfile.mkdtemp(prefix="consumer-stopped-")
    output = "lines" if job is cj.consumer_log_job else "results"
    shutil.copytree(os.path.join(target, output), os.path.join(stopped, output))
    assert job(spark, medium, stopped).count() == 0


def test_replacing_a_table_keeps_the_earlier_version(spark, tmp_path):
    target = str(tmp_path / "table")
    assert current_version(spark, target) is None
    first = replace_table(spark.createDataFrame([(1,)], "n int"), target)
    second = replace_table(spark.createDataFrame([(2,), (3,)], "n int"), target)
    assert current_version(spark, target) == second
    assert sorted(r.n for r in read_current(spark, target).collect()) == [2, 3]
    assert [r.n for r in spark.read.parquet(first).collect()] == [1]


def test_offset_continuity_counts_repeats_gaps_and_conflicts(spark):
    import datetime as dt

    from recordflow.schema import RECORD_SCHEMA

    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up rows of one partition: offset 0 twice (copies), 3 in two versions,
    # 5 once with a NULL key and once with a key; 1, 2 and 4 are missing.
    rows = [
        (None, "a", "t", 0, 0, ts), (None, "a", "t", 0, 0, ts),
        ("k", "b", "t", 0, 3, ts), ("k", "c", "t", 0, 3, ts),
        (None, "d", "t", 0, 5, ts), ("k", "d", "t", 0, 5, ts),
    ]
    got = profiling.offset_continuity(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("t", 0, 6, 3, 3, 0, 5, 3, 2)]


@pytest.mark.parametrize("job", [lj.offset_continuity_check, lj.partition_skew_report])
def test_checks_shuffle_numbers_only(spark, small, job, capsys):
    job(spark, small).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert exchanges and not any(re.search(r"\b(key|value)#", columns) for columns in exchanges)


def test_conflicts_are_told_from_copies(spark):
    # Made-up deliveries: a copy, a NULL against an empty text, and texts swapped between key and value.
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("a", "b", "t", 0, 0, at), ("a", "b", "t", 0, 0, at), (None, "", "t", 0, 1, at), ("", None, "t", 0, 1, at),
            ("a", "b", "t", 0, 3, at), ("b", "a", "t", 0, 3, at)]
    found = profiling.offset_continuity(spark.createDataFrame(rows, RECORD_SCHEMA)).first()
    assert (found.records, found.repeated_rows, found.missing_offsets, found.conflicts) == (3, 3, 1, 2)
