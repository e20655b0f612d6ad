"""Stateful processors: what a stream has to remember per key, kept in the state store.

A batch reads and writes the state of its own keys only, so its cost does not
grow with how long the stream has run. Queries that use them need the RocksDB
state store (``runner.start(..., rocksdb=True)``).
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from recordflow.operators.joins import send_to
from recordflow.operators.lines import complete_lines
from recordflow.schema import POSITION

_MATCH = Row("key", "value", "address", "at", "order_partition", "order_offset")
_VERSION = "at: long, partition: int, offset: long, value: string"
# Keys are dealt into this many groups. The number is part of a checkpoint's state and must not change.
KEY_GROUPS = 4096
# Versions of one key that a state row holds at most.
VERSIONS_A_ROW = 1000


def _latest(changes: list[tuple]) -> tuple:
    """The current one of a key's table rows: the highest offset, or by time if they span partitions."""
    one_partition = len({c[1] for c in changes}) == 1
    return max(changes, key=lambda c: (c[2],) if one_partition else c[:3])


class AsOfMatcher(StatefulProcessor):
    """Gives each order the address that its key had at the order's time.

    State holds every version of the key's address. With ``live`` it holds the
    current one only: it counts for all orders of later batches, whatever its time.
    Keys come in groups, as a call for each key costs more than the matching itself;
    each key still has state rows of its own, and only those of the batch's keys are read.
    """

    def __init__(self, live: bool):
        self._live = live

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._versions = handle.getMapState("versions", "key string, part int", f"held array<struct<{_VERSION}>>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        by_key = defaultdict(lambda: ([], []))
        for _, name, is_order, at, partition, offset, value in rows:
            by_key[name][is_order].append((at, partition, offset, value))
        any_stored = self._versions.exists()
        for name, (changes, orders) in by_key.items():
            known = self._stored(name) if any_stored and (orders or not self._live) else []
            if changes:
                self._store(name, known, changes)
            before = known[0] if self._live and known else None
            versions = sorted(changes if self._live else known + changes, key=lambda v: v[:3])
            times = [v[0] for v in versions]
            for at, partition, offset, value in orders:
                place = bisect_right(times, at)
                found = versions[place - 1] if place else before
                if found is not None and found[3] is not None:
                    yield _MATCH(name, value, found[3], at, partition, offset)

    def _stored(self, name: str) -> list[tuple]:
        known = []
        while len(known) % VERSIONS_A_ROW == 0:
            row = self._versions.getValue((name, len(known) // VERSIONS_A_ROW))
            if row is None:
                break
            known += [tuple(v) for v in row[0]]
        return known

    def _store(self, name: str, known: list[tuple], changes: list[tuple]) -> None:
        """Add ``changes`` behind the ``known`` versions; full state rows stay as they are."""
        if self._live:
            self._versions.updateValue((name, 0), ([_latest(changes)],))
            return
        full = len(known) // VERSIONS_A_ROW
        rest = known[full * VERSIONS_A_ROW:] + changes
        for i in range(0, len(rest), VERSIONS_A_ROW):
            self._versions.updateValue((name, full + i // VERSIONS_A_ROW), (rest[i:i + VERSIONS_A_ROW],))

    def close(self) -> None:
        pass


def match_as_of(orders_and_addresses: DataFrame, *, live: bool = False, topic: str = "order_join") -> DataFrame:
    """The as-of join of a stream of records tagged by ``_side`` ("order" or "address"), each delivered once.

    An order meets the addresses of its own and all earlier batches. Returns key,
    value (``ORDER send to ADDRESS``), topic, timestamp, order_partition and order_offset.
    """
    usable = F.col("key").isNotNull() & ((F.col("_side") == "address") | F.col("value").isNotNull())
    rows = orders_and_addresses.where(usable).select(
        F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)).alias("share"), "key", (F.col("_side") == "order").alias("is_order"),
        F.unix_micros("timestamp").alias("at"), "partition", "offset", "value",
    )
    matched = rows.groupBy("share").transformWithState(
        AsOfMatcher(live),
        "key string, value string, address string, at long, order_partition int, order_offset long",
        "Append", "None",
    )
    return matched.select(
        "key", send_to(F.col("value"), F.col("address")).alias("value"), F.lit(topic).alias("topic"),
        F.timestamp_micros("at").alias("timestamp"), "order_partition", "order_offset",
    )


# Offsets whose passage one state row remembers; a larger partition is shared by several tasks.
OFFSET_RANGE = 1 << 18


def add_offsets(begins: np.ndarray, ends: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges of offsets (ends exclusive), widened by ``new`` ones that lie outside them."""
    begins, ends = np.concatenate((begins, new)), np.concatenate((ends, new + 1))
    order = np.argsort(begins)
    begins, ends = begins[order], ends[order]
    apart = begins[1:] != ends[:-1]
    return begins[np.append(True, apart)], ends[np.append(apart, True)]


class FirstDelivery(StatefulProcessor):
    """Passes each offset of a partition on once. State holds the ranges of offsets passed, not each of them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._passed = handle.getValueState("passed", "begins array<long>, ends array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = self._passed.get() if self._passed.exists() else ([], [])
        begins, ends = (np.array(h, np.int64) for h in held)
        for batch in rows:
            offsets, first = np.unique(batch["offset"].to_numpy(), return_index=True)
            place = np.searchsorted(begins, offsets, "right") - 1
            new = (place < 0) | (offsets >= np.append(ends, 0)[place])
            if new.any():
                begins, ends = add_offsets(begins, ends, offsets[new])
                yield batch.iloc[np.sort(first[new])]
        self._passed.update((begins.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Every record of a stream once, however far apart its repeats arrive.

    A record is known by topic, partition and offset, which are never null. What is
    remembered grows with the gaps between offsets, not with the records, so
    it needs no time limit. Rows pass through Python, which takes two or three times as
    long as ``dropDuplicates``. For queries in append mode.
    """
    # Other columns than the position pass through pandas as text, which keeps numbers and times exact
    # beside nulls, and under plain names, as Spark loses those that begin with an underscore.
    others = [f for f in stream.schema if f.name not in POSITION]
    given, back = [], []
    for i, field in enumerate(others):
        column, kind = F.col(field.name), field.dataType.typeName()
        if kind == "timestamp":
            given.append(F.unix_micros(column).cast("string").alias(f"c{i}"))
            back.append(F.timestamp_micros(F.col(f"c{i}").cast("long")).alias(field.name))
        else:
            given.append((column if kind == "binary" else column.cast("string")).alias(f"c{i}"))
            back.append(F.col(f"c{i}").cast(field.dataType).alias(field.name))
    rows = stream.select(*POSITION, *given)
    ranges = rows.withColumn("range", F.expr(f"offset div {OFFSET_RANGE}")).groupBy("topic", "partition", "range")
    passed = ranges.transformWithStateInPandas(FirstDelivery(), rows.schema, "Append", "None")
    return passed.select(*POSITION, *back).select(*stream.columns)


# Keys of a time slice are dealt into this many groups, each with one state row.
FOLLOW_UP_GROUPS = 16
_CHECKOUT, _SAME_SLICE, _NEXT_SLICE = range(3)
_NEVER_BEFORE, _NEVER_AFTER = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class FollowUpMatcher(StatefulProcessor):
    """Tells for each checkout whether an order of its key follows within ``micros``.

    A group holds some of the keys in one time slice as long as the limit. An order follows a
    checkout of the slice in time if it is the key's last one in the slice and not before the
    checkout, or the first one of the next slice and not too late. These two times per
    key and the checkouts that still wait are all the state, however many orders a key has.
    """

    def __init__(self, micros: int):
        self._micros = micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._orders = handle.getValueState("orders", "keys array<string>, lasts array<long>, firsts array<long>")
        self._waiting = handle.getValueState(
            "waiting", "keys array<string>, times array<long>, partitions array<int>, offsets array<long>"
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        orders = _stored_frame(self._orders, {"key": object, "last": np.int64, "first": np.int64})
        waiting = _stored_frame(
            self._waiting, {"key": object, "at": np.int64, "partition": np.int32, "offset": np.int64}
        )
        had_waiting, new_orders = len(waiting) > 0, False

        def followed(checkouts: pd.DataFrame) -> np.ndarray:
            place = pd.Index(orders["key"]).get_indexer(checkouts["key"])
            at = checkouts["at"].to_numpy()
            last = np.append(orders["last"].to_numpy(), _NEVER_BEFORE)[place]
            first = np.append(orders["first"].to_numpy(), _NEVER_AFTER)[place]
            return (last >= at) | (first <= at + self._micros)

        for batch in rows:
            kind = batch["kind"].to_numpy()
            came = batch[kind != _CHECKOUT]
            if len(came):
                new_orders = True
                times = came["at"].to_numpy()
                same = came["kind"].to_numpy() == _SAME_SLICE
                came = pd.DataFrame({
                    "key": came["key"].to_numpy(object),
                    "last": np.where(same, times, _NEVER_BEFORE), "first": np.where(same, _NEVER_AFTER, times),
                })
                orders = pd.concat([orders, came]).groupby("key", sort=False, as_index=False).agg(
                    {"last": "max", "first": "min"}
                )
                if len(waiting):
                    late = followed(waiting)
                    if late.any():
                        yield waiting[late].assign(value=None, followed=True)[_REPORT]
                        waiting = waiting[~late]
            checkouts = batch[kind == _CHECKOUT]
            if len(checkouts):
                checkouts = checkouts.assign(followed=followed(checkouts))
                yield checkouts[_REPORT]
                waiting = pd.concat([waiting, checkouts.loc[~checkouts["followed"], waiting.columns]])
        if new_orders:
            self._orders.update(tuple(orders[c].tolist() for c in orders))
        if had_waiting or len(waiting):
            self._waiting.update(tuple(waiting[c].tolist() for c in waiting))

    def close(self) -> None:
        pass


_REPORT = ["key", "partition", "offset", "value", "at", "followed"]


def _stored_frame(state, columns: dict[str, type]) -> pd.DataFrame:
    """A state row of equally long lists as a table."""
    held = state.get() if state.exists() else [[] for _ in columns]
    return pd.DataFrame({name: np.array(h, kind) for (name, kind), h in zip(columns.items(), held)})


def match_follow_ups(orders_and_checkouts: DataFrame, hours: int) -> DataFrame:
    """Reports on a stream of records tagged by ``_side`` ("order" or "checkout"), each checkout delivered once.

    A row per checkout, ``followed`` or not, and a second one without its value
    if an order that follows it comes later. Repeated orders change nothing.
    """
    micros = hours * 3_600_000_000
    at = F.unix_micros("timestamp")
    begin = at - F.pmod(at, F.lit(micros))

    def place(begin: Column, kind: int) -> Column:
        return F.struct(begin.alias("slice"), F.lit(kind).alias("kind"))

    # An order counts for the checkouts of its own slice and of the one before.
    places = F.when(F.col("_side") == "checkout", F.array(place(begin, _CHECKOUT))).otherwise(
        F.array(place(begin, _SAME_SLICE), place(begin - micros, _NEXT_SLICE))
    )
    rows = orders_and_checkouts.where(F.col("key").isNotNull()).select(
        "key", at.alias("at"), "partition", "offset",
        F.when(F.col("_side") == "checkout", F.col("value")).alias("value"),
        F.pmod(F.xxhash64("key"), F.lit(FOLLOW_UP_GROUPS)).alias("share"), F.explode(places).alias("place"),
    )
    rows = rows.select("key", "at", "partition", "offset", "value", "share", "place.slice", "place.kind")
    matched = rows.groupBy("slice", "share").transformWithStateInPandas(
        FollowUpMatcher(micros),
        "key string, partition int, offset long, value string, at long, followed boolean", "Append", "None",
    )
    return matched.withColumn("timestamp", F.timestamp_micros("at")).drop("at")


_LINE = Row("filename", "read_at", "byte_start", "value", "valid")


class FileFollower(StatefulProcessor):
    """Reads on in each file from the last byte position, which is its only state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._position = handle.getValueState("position", "position long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        position = self._position.get()[0] if self._position.exists() else 0
        for row in sorted(rows, key=lambda r: r.read_at):
            if len(row.content) < position:
                position = 0
            for start, after, value in complete_lines(row.content, position):
                yield _LINE(key[0], row.read_at, start, value, value is not None)
                position = after
        self._position.update((position,))

    def close(self) -> None:
        pass


def follow_files(snapshots: DataFrame) -> DataFrame:
    """(filename, read_at, byte_start, value, valid) of every line that successive reads of growing files complete.

    ``value`` is NULL for a line that is not valid UTF-8.
    """
    rows = snapshots.select("filename", F.unix_micros("read_at").alias("read_at"), "content")
    found = rows.groupBy("filename").transformWithState(
        FileFollower(), "filename string, read_at long, byte_start long, value string, valid boolean", "Append", "None"
    )
    return found.withColumn("read_at", F.timestamp_micros("read_at"))
