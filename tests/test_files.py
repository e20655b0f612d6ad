"""Line ingestion, replay, backlog, truncation and text export against plain Python."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recordflow.operators import lines
from recordflow.plans import file_jobs as fj
from tests.brute import file_lines, line_count, table
from tests.oracle import assert_same

SCALES = ["medium", "odd"]


def _latest(base):
    latest = {}
    for row in table(base, "file_snapshots"):
        cur = latest.get(row["filename"])
        if cur is None or row["read_at"] > cur["read_at"]:
            latest[row["filename"]] = row
    return latest


def _stored(base):
    return {r["filename"]: r["position"] for r in table(base, "source_positions")}


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_lines(spark, scale, request):
    base = request.getfixturevalue(scale)
    want = []
    for name, row in _latest(base).items():
        for i, value in enumerate(file_lines(row["content"]) or [], 1):
            want.append((name, i, value))
    got = [tuple(r) for r in fj.ingest_lines(spark, base).collect()]
    assert sorted(got) == sorted(want) and want


@pytest.mark.parametrize("scale", SCALES)
def test_file_source_job_and_second_run(spark, scale, request):
    base = request.getfixturevalue(scale)
    stored = _stored(base)
    want = []
    for name, row in _latest(base).items():
        start = stored.get(name) or 0
        for i, value in enumerate(file_lines(row["content"]) or [], 1):
            if i > start:
                want.append((name, i, "test", None, value))
    target = tempfile.mkdtemp(prefix="file-source-")
    got = [tuple(r) for r in fj.file_source_job(spark, base, target).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert fj.file_source_job(spark, base, target).count() == 0
    bad = {r.filename for r in spark.read.parquet(os.path.join(target, "quarantine")).collect()}
    assert bad == {n for n, r in _latest(base).items() if file_lines(r["content"]) is None}


def test_source_options_require_file_names():
    with pytest.raises(ValueError):
        fj.source_options("")
    assert fj.source_options("*.log") == ("*.log", "test")


def _replay(base):
    stored = _stored(base)
    by_file = {}
    for row in table(base, "file_snapshots"):
        by_file.setdefault(row["filename"], []).append(row)
    emitted, final = [], {}
    for name, reads in by_file.items():
        pos = stored.get(name) or 0
        for row in sorted(reads, key=lambda r: r["read_at"]):
            got = file_lines(row["content"])
            if got is None:
                break
            for i, value in enumerate(got, 1):
                if i > pos:
                    emitted.append((name, i, row["read_at"].replace(tzinfo=None), value))
            pos = max(pos, len(got))
        final[name] = pos
    return emitted, final


@pytest.mark.parametrize("scale", SCALES)
def test_file_source_replay(spark, scale, request):
    base = request.getfixturevalue(scale)
    want, final = _replay(base)
    target = tempfile.mkdtemp(prefix="replay-")
    got = [(r.filename, r.position, r.read_at.replace(tzinfo=None), r.value)
           for r in fj.file_source_replay(spark, base, target).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    stored = {r.filename: r.position for r in spark.read.parquet(os.path.join(target, "positions")).collect()}
    assert stored == final


def test_replay_with_small_time_buckets(spark, medium):
    want, _ = _replay(medium)
    emitted, _ = lines.replay(
        fj.read_snapshots(spark, medium), fj.read_source_positions(spark, medium), bucket_micros=1_000_000
    )
    got = [(r.filename, r.position, r.read_at.replace(tzinfo=None), r.value) for r in emitted.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_file_ingest_backlog(spark, scale, request):
    base = request.getfixturevalue(scale)
    stored = _stored(base)
    want = []
    for name, row in _latest(base).items():
        n = line_count(row["content"])
        pos = stored.get(name)
        want.append((name, row["read_at"].replace(tzinfo=None), n, pos, max(n - (pos or 0), 0),
                     pos is not None and pos > n))
    got = [(r[0], r[1].replace(tzinfo=None), *r[2:]) for r in fj.file_ingest_backlog(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_file_truncation_check(spark, scale, request):
    base = request.getfixturevalue(scale)
    by_file = {}
    for row in table(base, "file_snapshots"):
        by_file.setdefault(row["filename"], []).append(row)
    want = []
    for name, reads in by_file.items():
        reads.sort(key=lambda r: r["read_at"])
        for prev, cur in zip(reads, reads[1:]):
            a, b = line_count(prev["content"]), line_count(cur["content"])
            if b < a:
                want.append((name, cur["read_at"].replace(tzinfo=None), a, b))
    got = [(r[0], r[1].replace(tzinfo=None), r[2], r[3]) for r in fj.file_truncation_check(spark, base).collect()]
    assert sorted(got) == sorted(want)


def _read_text_files(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, "rb") as fh:
            out.append(fh.read())
    return b"".join(out)


@pytest.mark.parametrize("scale", SCALES)
def test_file_sink_job(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert_same(fj.file_sink_job(spark, base), base, fj.FILE_SINK_JOB_SQL)
    target = tempfile.mkdtemp(prefix="file-sink-")
    fj.file_sink_job(spark, base, target).count()
    runs = glob.glob(os.path.join(target, "files", "*"))
    assert len(runs) == 1
    records = {}
    for r in table(base, "topic_log"):
        if r["topic"] == "test":
            records[(r["partition"], r["offset"])] = r["value"]
    ordered = sorted((k, v) for k, v in records.items() if v is not None)
    expected = "".join(v + "\n" for _, v in ordered).encode("utf-8")
    assert _read_text_files(runs[0]) == expected
    rejects = spark.read.parquet(os.path.join(target, "rejects")).count()
    assert rejects == sum(1 for v in records.values() if v is None)
    fj.file_sink_job(spark, base, target).count()
    assert len(glob.glob(os.path.join(target, "files", "*"))) == 2
    assert _read_text_files(runs[0]) == expected


def test_write_lines_keeps_order_across_tasks(spark):
    from recordflow.sinks.text import write_lines

    rows = [(p, o, f"v{p}-{o}") for p in range(3) for o in range(0, 3000, 3)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string").repartition(7)
    folder = os.path.join(tempfile.mkdtemp(prefix="lines-"), "out")
    write_lines(df, folder)
    text = _read_text_files(folder).decode()
    assert text == "".join(f"v{p}-{o}\n" for p, o, _ in sorted(rows))


@pytest.mark.parametrize("scale", SCALES)
def test_file_relay_job(spark, scale, request):
    base = request.getfixturevalue(scale)
    target = tempfile.mkdtemp(prefix="relay-")
    got = fj.file_relay_job(spark, base, target).collect()
    runs = glob.glob(os.path.join(target, "files", "*"))
    exported = _read_text_files(runs[0]).decode("utf-8").split("\n")[:-1] if got else []
    assert sorted(exported) == sorted(r.line for r in got)
    stored = _stored(base)
    want = []
    for name, row in _latest(base).items():
        for i, value in enumerate(file_lines(row["content"]) or [], 1):
            if i > (stored.get(name) or 0):
                want.append((name, i, value))
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert fj.file_relay_job(spark, base, target).count() == 0


def test_line_rules_on_edge_files(spark):
    # Made-up file contents covering each line rule.
    cases = [
        (b"a\nb\n", ["a", "b"]),
        (b"a\r\nb\rc\n\nlast", ["a", "b", "c", "", "last"]),
        (b"\xef\xbb\xbfa\n", ["a"]),
        (b"", []),
        (b"\xef\xbb\xbf", []),
        (b"  \t \n", ["  \t "]),
        (b"x\r", ["x"]),
        (b"\r\n\r\n", ["", ""]),
    ]
    df = spark.createDataFrame([(f"f{i}", c) for i, (c, _) in enumerate(cases)], "filename string, content binary")
    df = df.withColumn("read_at", F.current_timestamp())
    got = {}
    for r in lines.new_lines(df, F.lit(0).cast("bigint")).collect():
        got.setdefault(r.filename, []).append((r.position, r.value))
    for i, (_, want) in enumerate(cases):
        assert [v for _, v in sorted(got.get(f"f{i}", []))] == want
    counts = {r.filename: r.lines for r in lines.snapshot_counts(df).collect()}
    assert counts == {f"f{i}": len(w) for i, (_, w) in enumerate(cases)}
    bad = spark.createDataFrame([("bad", b"x\xffy")], "filename string, content binary").withColumn(
        "read_at", F.current_timestamp())
    assert lines.new_lines(bad, F.lit(0).cast("bigint")).count() == 0


def test_file_source_job_after_a_stop_before_positions_were_stored(spark, medium):
    import shutil

    target = tempfile.mkdtemp(prefix="file-source-stop-")
    assert fj.file_source_job(spark, medium, target).count() > 0
    # A stop after the records were written but before positions were stored:
    # a fresh target holding only the written records.
    stopped = tempfile.mkdtemp(prefix="file-source-stopped-")
    shutil.copytree(os.path.join(target, "records"), os.path.join(stopped, "records"))
    assert fj.file_source_job(spark, medium, stopped).count() == 0
