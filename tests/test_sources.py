"""Text files from storage, Kafka row conversions and schema checks of the readers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recordflow.operators import lines
from recordflow.sources.kafka import from_kafka_rows, read_topics, to_kafka_rows, write_topics
from recordflow.sources.records import SchemaMismatch, read_records
from recordflow.sources.text_files import read_file_snapshots, read_text_lines
from tests.brute import file_lines


def _folder():
    return tempfile.mkdtemp(prefix="text-files-")


def test_text_lines_numbered_across_many_splits(spark):
    folder = _folder()
    with open(os.path.join(folder, "numbers.txt"), "w") as fh:
        fh.write("".join(f"{i}\n" for i in range(1, 200_001)))
    with open(os.path.join(folder, "short.txt"), "w") as fh:
        fh.write("a\r\nb\rc\n\nlast")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        got = read_text_lines(spark, folder)
        numbers = got.where(F.col("filename").endswith("numbers.txt"))
        assert numbers.count() == 200_000
        assert numbers.where(F.col("position") != F.col("value").cast("bigint")).count() == 0
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    short = sorted((r.position, r.value) for r in got.where(F.col("filename").endswith("short.txt")).collect())
    assert short == [(1, "a"), (2, "b"), (3, "c"), (4, ""), (5, "last")]


def test_file_snapshots_from_storage_follow_line_rules(spark):
    folder = _folder()
    # Made-up file contents: mixed line ends, a byte-order mark, invalid bytes, an empty file.
    contents = {"mixed.txt": b"a\r\nb\rc\n\nlast", "bom.txt": b"\xef\xbb\xbfx\ny\n", "bad.txt": b"x\xffy\n",
                "empty.txt": b""}
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    snaps = read_file_snapshots(spark, folder)
    got = {}
    for r in lines.new_lines(snaps, F.lit(0).cast("bigint")).collect():
        got.setdefault(os.path.basename(r.filename), []).append((r.position, r.value))
    for name, data in contents.items():
        want = file_lines(data) or []
        assert sorted(got.get(name, [])) == list(enumerate(want, 1))


def test_kafka_rows_round_trip(spark):
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up Kafka source rows, one with bytes that are not UTF-8.
    rows = [(b"k1", "v1".encode(), "test", 0, 5, now, 0), (None, b"\xff", "test", 1, 6, now, 0)]
    src = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                      "timestamp timestamp, timestampType int")
    recs = from_kafka_rows(src).orderBy("offset").collect()
    assert [(r.key, r.value, r.partition, r.offset) for r in recs] == [("k1", "v1", 0, 5), (None, "�", 1, 6)]
    back = to_kafka_rows(from_kafka_rows(src)).orderBy("partition").collect()
    assert back[0].key == b"k1" and back[0].value == b"v1" and back[1].key is None


def test_topics_are_read_and_written_through_the_kafka_source(spark, monkeypatch):
    """The session's own reader and writer are replaced: no broker runs here."""
    from pyspark.sql import DataFrameReader, DataFrameWriter

    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    held = spark.createDataFrame([(b"k", b"v", "test", 0, 5, now, 0)], "key binary, value binary, topic string, "
                                 "partition int, offset bigint, timestamp timestamp, timestampType int")
    asked, sent = {}, []
    monkeypatch.setattr(DataFrameReader, "format", lambda self, name: asked.update(format=name) or self)
    monkeypatch.setattr(DataFrameReader, "options", lambda self, **options: asked.update(options) or self)
    monkeypatch.setattr(DataFrameReader, "load", lambda self: held)
    found = read_topics(spark, "broker:9092", ["test", "address"], startingOffsets="earliest")
    assert [(r.key, r.value, r.offset) for r in found.collect()] == [("k", "v", 5)]
    assert asked == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "test,address",
                     "startingOffsets": "earliest"}
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: sent.append(self._df.columns))
    write_topics(found, "broker:9092")
    assert sent == [["key", "value", "topic", "partition"]]


def test_record_reader_rejects_other_schemas(spark, small):
    with pytest.raises(SchemaMismatch):
        read_records(spark, f"{small}/outbox.parquet")
    folder = _folder()
    spark.createDataFrame([("k", "v", "t", 0, "1", dt.datetime(2026, 3, 2))],
                          "key string, value string, topic string, partition int, offset string, "
                          "timestamp timestamp").write.parquet(f"{folder}/bad.parquet")
    with pytest.raises(SchemaMismatch):
        read_records(spark, f"{folder}/bad.parquet")
    assert read_records(spark, f"{small}/topic_log.parquet").count() > 0
