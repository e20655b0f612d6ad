"""Streaming jobs: filters, processors, de-duplication, running figures, tables, joins, files."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators import joins, lines
from recordflow.operators.processing import RecordProcessor, process_records
from recordflow.operators.records import long_values, retopic, to_records
from recordflow.operators.sizing import broadcast_if_small
from recordflow.schema import POSITION, RECORD_COLUMNS
from recordflow.sinks.text import write_lines
from recordflow.sources.kafka import from_kafka_rows
from recordflow.streaming.keyed_state import first_deliveries, follow_files, match_as_of, match_follow_ups
from recordflow.streaming.runner import (
    BATCH,
    completed_attempt,
    new_attempt,
    read_batches,
    read_state,
    start,
    write_batch,
    write_snapshot,
)

Trigger = Mapping[str, object] | None


def unique_records(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a topic: remembers every position passed on, with no time limit.

    Jobs over whole logs use ``first_deliveries``, which remembers ranges of offsets instead.
    """
    return stream.dropDuplicates(POSITION)


def start_filter_copy(
    stream: DataFrame, path: str, checkpoint: str, *, source_topic: str = "stream_log",
    target_topic: str = "stream_log_copy", units: int = 5, trigger: Trigger = None,
) -> StreamingQuery:
    """Copy records of ``source_topic`` whose value exceeds ``units`` UTF-16 units to ``target_topic``."""
    kept = long_values(unique_records(stream.where(F.col("topic") == source_topic)), units)
    return start(retopic(kept, target_topic).select(*RECORD_COLUMNS), checkpoint, path=path, trigger=trigger)


def start_processor(
    stream: DataFrame, processor: Callable[[], RecordProcessor], path: str, checkpoint: str, *,
    source_topic: str = "stream_log", target_topic: str = "stream_log_filter", trigger: Trigger = None,
) -> StreamingQuery:
    """Run a user record processor over ``source_topic``; forward its output to ``target_topic``."""
    records = unique_records(stream.where(F.col("topic") == source_topic))
    forwarded = process_records(records, processor)
    return start(retopic(forwarded, target_topic).select(*RECORD_COLUMNS), checkpoint, path=path, trigger=trigger)


def start_dedupe(stream: DataFrame, path: str, checkpoint: str, *, trigger: Trigger = None) -> StreamingQuery:
    """Pass each record on exactly once, however far apart its repeats arrive."""
    return start(first_deliveries(stream).select(*RECORD_COLUMNS), checkpoint, path=path, trigger=trigger, rocksdb=True)


ARCHIVE_SCHEMA = "key string, value string, partition int, offset bigint, timestamp timestamp, topic string, day date"


def start_archive(messages: DataFrame, path: str, checkpoint: str, *, trigger: Trigger = None) -> StreamingQuery:
    """Archive a message broker's rows (key and value as bytes) as records, in folders by topic and UTC day.

    Every message is written once, under the day of its own timestamp, however late it comes.
    A batch writes one file for each topic and day, or for each million offsets of a larger one.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("unix_micros(timestamp) div 86400000000").cast("int"))
    records = from_kafka_rows(first_deliveries(messages)).withColumn("day", day)
    records = records.repartition("topic", "day", F.expr("offset div 1000000"))
    return start(records, checkpoint, path=path, trigger=trigger, partition_by=["topic", "day"], rocksdb=True)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived records; a filter on topic or day reads only its folders."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*RECORD_COLUMNS, "day")


def start_partition_counts(stream: DataFrame, root: str, checkpoint: str, *, trigger: Trigger = None) -> StreamingQuery:
    """Running records, last offset and newest timestamp per partition; updates per batch under ``root``."""
    figures = unique_records(stream).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("newest_timestamp"),
    )
    return start(figures, checkpoint, mode="update", trigger=trigger,
                 foreach_batch=lambda batch, batch_id: write_batch(batch, root, batch_id))


def partition_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Current figures: the greatest of each running figure (they only grow)."""
    return read_batches(spark, root).groupBy("topic", "partition").agg(
        F.max("records").alias("records"),
        F.max("last_offset").alias("last_offset"),
        F.max("newest_timestamp").alias("newest_timestamp"),
    )


def start_table_updates(
    stream: DataFrame, root: str, checkpoint: str, *, trigger: Trigger = None, snapshot_every: int = 100
) -> StreamingQuery:
    """Keep the current row of every (topic, key) of a changelog stream.

    Each batch writes the keys it changed: an upsert with the current row,
    or a delete (``deleted`` true, value NULL) passed on downstream. Every
    ``snapshot_every`` batches the whole table is stored, and readers begin there.
    """
    state = stream.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.max(F.struct("offset", "partition", "timestamp", "value")).alias("_by_offset"),
        F.max(F.struct("timestamp", "partition", "offset", "value")).alias("_by_time"),
        F.min("partition").alias("_lo"),
        F.max("partition").alias("_hi"),
    )

    def pick(field: str):
        return F.when(F.col("_lo") == F.col("_hi"), F.col(f"_by_offset.{field}")).otherwise(
            F.col(f"_by_time.{field}")
        )

    changes = state.select(
        "topic", "key", *[pick(f).alias(f) for f in ("value", "timestamp", "partition", "offset")]
    ).withColumn("deleted", F.col("value").isNull())

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
        write_snapshot(lambda: current_table(batch.sparkSession, root, batch_id).withColumn("deleted", F.lit(False)),
                       root, batch_id, snapshot_every)

    return start(changes, checkpoint, mode="update", trigger=trigger, foreach_batch=step)


def current_table(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The table after all batches, or those up to ``upto``: each key's latest change, deleted keys left out."""
    latest = read_state(spark, root, upto).groupBy("topic", "key").agg(
        F.max(F.struct(BATCH, "value", "timestamp", "partition", "offset", "deleted")).alias("_c")
    )
    return latest.where(~F.col("_c.deleted")).select(
        "topic", "key", F.col("_c.value").alias("value"), F.col("_c.timestamp").alias("timestamp"),
        F.col("_c.partition").alias("partition"), F.col("_c.offset").alias("offset"),
    )


def start_text_export(stream: DataFrame, root: str, checkpoint: str, *, trigger: Trigger = None) -> StreamingQuery:
    """Export each batch's non-NULL values as text files in offset order per partition.

    Under ``root``: files/ (the text), written/ (partition, offset, line) and
    rejects/ (NULL values), each in a folder per batch id.
    """

    def export(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        kept = batch.where(F.col("value").isNotNull())
        if completed_attempt(batch.sparkSession, f"{root}/files", batch_id) is None:
            write_lines(kept, new_attempt(f"{root}/files", batch_id))
        write_batch(kept.select("partition", "offset", F.col("value").alias("line")), f"{root}/written", batch_id)
        write_batch(batch.where(F.col("value").isNull()).select(*POSITION, "key"), f"{root}/rejects", batch_id)
        batch.unpersist()

    return start(unique_records(stream), checkpoint, foreach_batch=export, trigger=trigger)


def start_line_source(
    snapshots: DataFrame, initial_positions: DataFrame, root: str, checkpoint: str, *,
    topic: str = "test", trigger: Trigger = None, snapshot_every: int = 100,
) -> StreamingQuery:
    """Turn each newly observed file read into records for the lines past its position.

    Positions start from ``initial_positions`` and are kept under
    ``root``/state per batch, all of them every ``snapshot_every`` batches; a file stops at its first read that is not
    valid UTF-8. Lines go to ``root``/lines, records of ``topic`` to
    ``root``/records, stopped files to ``root``/quarantine.
    """
    spark = snapshots.sparkSession
    start_positions = initial_positions.select("filename", "position")

    def positions_upto(batch_id: int) -> DataFrame:
        state = read_state(
            spark, f"{root}/state", batch_id, schema="filename string, position bigint, stopped boolean"
        )
        return state.drop(BATCH)

    def furthest(state: DataFrame) -> DataFrame:
        return state.groupBy("filename").agg(F.max("position").alias("position"), F.max("stopped").alias("stopped"))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Positions of the files read in this batch only; other files' state is not touched.
        files = broadcast_if_small(batch.select("filename").distinct())
        known = furthest(positions_upto(batch_id - 1).join(files, "filename", "left_semi"))
        stopped = known.where("stopped").select("filename")
        positions = start_positions.join(files, "filename", "left_semi").unionByName(
            known.select("filename", "position")
        ).groupBy("filename").agg(
            F.max("position").alias("position")
        )
        live = batch.join(stopped, "filename", "left_anti")
        plan = lines.replay_plan(live, positions).persist()
        emitted, final = lines.replay(live, positions, plan=plan)
        newly_stopped = plan.where(~F.col("valid")).select("filename").distinct()
        write_batch(emitted, f"{root}/lines", batch_id)
        written = read_batches(spark, f"{root}/lines", batch_id, after=batch_id - 1)
        write_batch(
            written.select("filename", "position", F.lit(topic).alias("topic"),
                           F.lit(None).cast("string").alias("key"), "value"),
            f"{root}/records", batch_id,
        )
        write_batch(newly_stopped, f"{root}/quarantine", batch_id)
        new_state = final.join(newly_stopped.withColumn("stopped", F.lit(True)), "filename", "left").select(
            "filename", "position", F.coalesce(F.col("stopped"), F.lit(False)).alias("stopped")
        )
        write_batch(new_state, f"{root}/state", batch_id)
        write_snapshot(lambda: furthest(positions_upto(batch_id)), f"{root}/state", batch_id, snapshot_every)
        plan.unpersist()
        batch.unpersist()

    return start(snapshots, checkpoint, foreach_batch=step, trigger=trigger)


def tagged_union(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders and address changes as one stream, tagged by side, each record once."""
    both = orders.withColumn("_side", F.lit("order")).unionByName(addresses.withColumn("_side", F.lit("address")))
    return unique_records(both)


def start_table_join(
    orders: DataFrame, addresses: DataFrame, root: str, checkpoint: str, *,
    live: bool = False, trigger: Trigger = None, output: str | None = None,
) -> StreamingQuery:
    """The as-of order join on live streams, with each key's addresses in the state store.

    Joined records go to ``output``, by default ``root``/order_join, per batch. With ``live=False``
    every address seen so far is kept and each order meets the latest one at
    or before its timestamp. With ``live=True`` only each key's latest address
    is kept and an order meets the state at its arrival: addresses of earlier
    batches count whatever their timestamps, so a late order sees later addresses.
    A batch reads the state of its own keys only, however long the stream has run.
    The rows that one batch brings for one group of keys are held by one task; limit a batch
    by the source's options (``maxFilesPerTrigger``, ``maxBytesPerTrigger``).
    """
    joined = match_as_of(tagged_union(orders, addresses), live=live)
    return start(joined, checkpoint, trigger=trigger, rocksdb=True,
                 foreach_batch=lambda batch, batch_id: write_batch(batch, output or f"{root}/order_join", batch_id))


def start_follow_ups(
    checkouts: DataFrame, orders: DataFrame, root: str, checkpoint: str, *, hours: int = 24, trigger: Trigger = None
) -> StreamingQuery:
    """Match checkouts with orders of the same key up to ``hours`` after them; reports go to ``root`` per batch."""
    both = unique_records(checkouts).withColumn("_side", F.lit("checkout")).unionByName(
        orders.withColumn("_side", F.lit("order"))
    )
    return start(match_follow_ups(both, hours), checkpoint, trigger=trigger, rocksdb=True,
                 foreach_batch=lambda batch, batch_id: write_batch(batch, root, batch_id))


def unfollowed(spark: SparkSession, root: str) -> DataFrame:
    """The checkouts that no order has followed so far."""
    reports = read_batches(spark, root)
    late = reports.where("followed").select("partition", "offset")
    open_ones = reports.where("NOT followed").select("partition", "offset", "key", "value", "timestamp")
    return open_ones.join(late, ["partition", "offset"], "left_anti")


_READING = r'\A\{"t":(-?[0-9]{1,9}),"h":(-?[0-9]{1,9}),"b":(-?[0-9]{1,9})\}\z'


def is_reading() -> Column:
    """True for a record with a key whose value is a device reading of temperature, humidity and battery."""
    return F.coalesce(F.col("key").isNotNull() & F.col("value").rlike(_READING), F.lit(False))


def start_hourly_readings(readings: DataFrame, root: str, checkpoint: str, *, trigger: Trigger = None) -> StreamingQuery:
    """Keep hourly figures per device; each batch writes the hours it changed under ``root``.

    A reading counts in the hour of its own timestamp, however late it comes.
    """
    micros = F.unix_micros("timestamp")
    parts = [F.regexp_extract("value", _READING, i).cast("int").alias(n) for i, n in enumerate("thb", 1)]
    rows = unique_records(readings.where(is_reading())).select(
        "key", F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))).alias("hour"),
        "timestamp", "partition", "offset", *parts,
    )
    figures = rows.groupBy("key", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.min("t").alias("t_min"), F.max("t").alias("t_max"),
        (F.sum("t") / F.count(F.lit(1))).alias("t_mean"), (F.sum("h") / F.count(F.lit(1))).alias("h_mean"),
        F.max(F.struct("timestamp", "partition", "offset", "b"))["b"].alias("b_last"),
    )
    return start(figures, checkpoint, mode="update", trigger=trigger,
                 foreach_batch=lambda batch, batch_id: write_batch(batch, root, batch_id))


def hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each hour as its latest batch left it."""
    changes = read_batches(spark, root)
    names = [c for c in changes.columns if c not in ("key", "hour", BATCH)]
    latest = changes.groupBy("key", "hour").agg(F.max_by(F.struct(*names), BATCH).alias("latest"))
    return latest.select("key", "hour", "latest.*")


def start_file_tail(
    snapshots: DataFrame, root: str, checkpoint: str, *, topic: str = "test", trigger: Trigger = None
) -> StreamingQuery:
    """Follow growing text files by byte position: ended lines become keyless records of ``topic``.

    Under ``root``: lines/, records/ and quarantine/ (lines that are not valid UTF-8, by file and byte).
    Positions count only once a batch is written, so a restart loses no line and repeats none.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/read", batch_id)
        read = read_batches(batch.sparkSession, f"{root}/read", batch_id, after=batch_id - 1).drop(BATCH)
        lines_read = read.where("valid").drop("valid")
        write_batch(lines_read, f"{root}/lines", batch_id)
        records = to_records(lines_read, topic, F.col("value"), timestamp=F.col("read_at"), keep=["filename", "byte_start"])
        write_batch(records, f"{root}/records", batch_id)
        write_batch(read.where("NOT valid").select("filename", "read_at", "byte_start"), f"{root}/quarantine", batch_id)

    return start(follow_files(snapshots), checkpoint, trigger=trigger, rocksdb=True, foreach_batch=step)


def start_global_join(
    orders: DataFrame, load_table: Callable[[], DataFrame], root: str, checkpoint: str, *,
    trigger: Trigger = None, max_broadcast_rows: int = 2_000_000, output: str | None = None,
) -> StreamingQuery:
    """Join each batch of orders to the current state of a table that is reloaded as it changes.

    ``load_table()`` returns the changelog rows of the table (key, value,
    timestamp, partition, offset); it is reduced to the current row per key
    and fully loaded before the batch's orders are joined. Before each batch
    the names, sizes and times of the table's files are summed up: while they
    are those the current state was built from, that state is reused, so a
    quiet table is not reduced again for every batch. Joined records go to
    ``output``, by default ``root``/order_join.
    """
    built: dict[str, object] = {}

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = load_table()
        parts = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
        listed = rows.select(F.xxhash64(*parts).alias("file")).distinct()
        files = tuple(listed.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first())
        if built.get("files") != files:
            built["table"] = joins.prepare_lookup(
                joins.current_addresses(rows), max_broadcast_rows=max_broadcast_rows
            )
            built["files"] = files
        joined = joins.global_join(batch, None, prepared=built["table"])
        write_batch(joined, output or f"{root}/order_join", batch_id)

    return start(unique_records(orders), checkpoint, foreach_batch=step, trigger=trigger)
