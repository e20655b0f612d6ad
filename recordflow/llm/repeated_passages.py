"""Byte strings of a set length that occur more than once anywhere in a corpus.

Every text is marked at positions that depend only on the bytes around them,
close enough together that each string of ``length`` bytes holds a mark. Two
equal strings hold the same mark at the same distance, so it is enough to
compare the surroundings of equal marks. Surroundings that are equal as a whole
are settled by counting hashes. The others are sorted as suffixes: where a
suffix shares ``length`` bytes or more with its neighbour in the order, that
stretch occurs twice.

Marks inside a very common passage can have any number of different
surroundings. Those are not gathered in one place: the hashes of all strings of
``length`` bytes over such a mark are counted across the cluster instead.

Different texts are stored once, in buckets. Every later step sends the places
of marks to the texts, never the texts to the marks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import stored, stored_by
from recordflow.llm.suffix_array import common_prefixes, suffix_array
from recordflow.operators.sizing import broadcast_if_small

# An odd number whose powers weigh the bytes of a rolling hash modulo 2**64, and its inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``size`` powers of the base and of its inverse."""
    return tuple(
        np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(np.full(size - 1, base, np.uint64))))
        for base in (_BASE, _INVERSE)
    )


# Enough for most texts; longer ones work out their own.
_POWERS = _powers(1 << 16)


class Hashes:
    """Hashes of any stretch of a text, from prefix sums of its weighted bytes."""

    def __init__(self, text: bytes):
        up, self._down = _POWERS if len(text) < len(_POWERS[0]) else _powers(len(text) + 1)
        weighted = _BYTE_VALUES[np.frombuffer(text, np.uint8)] * up[: len(text)]
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)))

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self._sums[ends] - self._sums[begins]) * self._down[begins]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xD6E8FEB86659FD93)

    def grams(self, width: int) -> np.ndarray:
        """Hashes of all stretches of ``width`` bytes."""
        found = (self._sums[width:] - self._sums[:-width]) * self._down[: len(self._sums) - width]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xD6E8FEB86659FD93)


def marks(hashes: np.ndarray, span: int) -> np.ndarray:
    """Places of the smallest hash, and of those the first, of every ``span`` neighbouring ones."""
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(keyed) // span) * span, np.iinfo(np.uint64).max)
    blocks[: len(keyed)] = keyed
    blocks = blocks.reshape(-1, span)
    onward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(keyed) - span + 1
    least = np.minimum(back[:count], onward[span - 1 : span - 1 + count]) & np.uint64(0xFFFFFFFF)
    return least[np.flatnonzero(np.diff(least, prepend=np.uint64(1 << 40)))].astype(np.int64)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two byte strings."""
    size = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differ.argmax()) if differ.any() else size


def _branches(sides: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each string the parts it shares with another one, as (end of the part, name of the part).

    A part ends where strings that were equal so far part ways. Parts have
    one name if and only if the strings are equal up to their ends.
    """
    order = sorted(range(len(sides)), key=sides.__getitem__)
    common = [0, *(_shared(sides[a], sides[b]) for a, b in zip(order, order[1:])), 0]
    found: list[list[tuple[int, int]]] = [[] for _ in sides]
    path: list[tuple[int, int]] = []
    for place, row in enumerate(order):
        while path and path[-1][0] > common[place]:
            path.pop()
        # The ends on this string's way: where it leaves the next ones, nearest last.
        ahead, low = [], len(sides[row]) + 1
        for after in range(place + 1, len(common)):
            shared = common[after]
            if shared < low:
                if shared <= (path[-1][0] if path else 0):
                    break
                ahead.append(shared)
                low = shared
        path += [(end, place) for end in reversed(ahead)]
        found[row] = list(path)
    return found


def repeated_stretches(contexts: list[tuple[bytes, bytes]], length: int) -> list[list[tuple[int, int]]]:
    """For each context the stretches of ``length`` bytes or more that another one has at the same place.

    A context is the text before a mark, reversed, and the text from the mark
    on; places count from the mark. What a context shares with no other is cut off.
    If less than ``length`` bytes are left, it has no such stretch and completes
    no other's. The rest is written as one symbol per part in which no two
    contexts part ways. The suffix array of all these strings gives for every part
    the longest stretch from there that occurs in another context.
    """
    left = _branches([a for a, _ in contexts])
    right = _branches([b for _, b in contexts])
    text: list[int] = []
    places: list[tuple[int, int, int]] = []
    names: dict[tuple[int, int, int], int] = {}
    for row, (before, after) in enumerate(zip(left, right)):
        if (before[-1][0] if before else 0) + (after[-1][0] if after else 0) < length:
            continue
        begin = 0
        parts = []
        for end, name in before:
            parts.append((-end, -begin, names.setdefault((0, end, name), len(names) + 2)))
            begin = end
        parts.reverse()
        begin = 0
        for end, name in after:
            parts.append((begin, end, names.setdefault((1, end, name), len(names) + 2)))
            begin = end
        for begin, end, symbol in parts:
            text.append(symbol)
            places.append((row, begin, end))
        text.append(1)
        places.append((row, 0, 0))
    text.append(0)
    order = suffix_array(text)
    shared = [*common_prefixes(text, order), 0]
    found: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for at, place in enumerate(order[1:], 1):
        if text[place] == 1:
            continue
        row, begin, _ = places[place]
        last, most = place, max(shared[at], shared[at + 1])
        while last < place + most and text[last] != 1:
            last += 1
        if last > place and places[last - 1][2] - begin >= length:
            found[row].append((begin, places[last - 1][2]))
    return found


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def _mark_texts(texts: DataFrame, length: int, width: int) -> DataFrame:
    """(key, copies, at, gram, around) for each mark: its place, the hash of its bytes, the hash of its surroundings."""
    span = length - width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, grams, arounds = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                if len(text) < length:
                    continue
                hashes = Hashes(text)
                gram = hashes.grams(width)
                at = marks(gram, span)
                begins, ends = np.maximum(at - span + 1, 0), np.minimum(at + length, len(text))
                edges = ((at - begins) * 1009 + ends - at).astype(np.uint64)
                keys.append(np.full(len(at), row))
                places.append(at)
                grams.append(gram[at])
                arounds.append(hashes.of(begins, ends) + edges)
            if keys:
                columns = [np.concatenate(places), *(np.concatenate(c).view(np.int64) for c in (grams, arounds))]
                text = batch.select(["key", "copies"]).take(pa.array(np.concatenate(keys)))
                yield pa.RecordBatch.from_arrays(
                    [*text.columns, *map(pa.array, columns)], ["key", "copies", "at", "gram", "around"]
                )

    return texts.mapInArrow(run, "key binary, copies long, at long, gram long, around long")


def _surroundings(texts: DataFrame, length: int, width: int) -> DataFrame:
    """(gram, around, before reversed, after) of the marks in ``wanted`` of each text."""
    span = length - width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for text, wanted in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                for mark in wanted.as_py():
                    at = mark["at"]
                    values = (mark["gram"], mark["around"], text[max(at - span + 1, 0) : at][::-1], text[at : at + length])
                    for column, value in zip(out, values):
                        column.append(value)
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, types)], ["gram", "around", "before", "after"]
            )

    return texts.mapInArrow(run, "gram long, around long, before binary, after binary")


def _blocks(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Strings of ``length`` bytes over each mark in ``wanted``, by neighbouring places.

    A string is named by how far before the mark it begins. A block covers
    those from ``low`` to ``high``: ``core`` is the hash of the bytes that all
    have in common, ``whole`` of all bytes that they cover.
    """
    span = length - width + 1
    step = max(span // 10, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.arange(0, span, step)
        last = np.minimum(first + step, span) - 1
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                text, out = text.as_py(), []
                hashes = Hashes(text)
                for mark in wanted.as_py():
                    at = mark["at"]
                    least, most = max(at + length - len(text), 0), min(at, span - 1)
                    block = np.flatnonzero((last >= least) & (first <= most))
                    low, high = np.maximum(first[block], least), np.minimum(last[block], most)
                    core = hashes.of(at - first[block], at + length - last[block])
                    whole = hashes.of(at - high, at + length - low) + (low * 1009 + high).astype(np.uint64)
                    same = [np.full(len(block), mark[name]) for name in ("gram", "around")]
                    out.append((*same, block, low, high, core.view(np.int64), whole.view(np.int64)))
                columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "around", "block", "low", "high", "core", "whole"])

    return texts.mapInArrow(run, "gram long, around long, block long, low long, high long, core long, whole long")


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """(gram, around, low, window): the hash of each string in the ``blocks`` of the marks in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                hashes, out = Hashes(text.as_py()), []
                for mark in wanted.as_py():
                    low = np.concatenate([np.arange(b["low"], b["high"] + 1) for b in mark["blocks"]])
                    window = hashes.of(mark["at"] - low, mark["at"] - low + length).view(np.int64)
                    out.append((*(np.full(len(low), mark[name]) for name in ("gram", "around")), low, window))
                columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "around", "low", "window"])

    return texts.mapInArrow(run, "gram long, around long, low long, window long")


def _more_than_one(rows: DataFrame, *same: str) -> DataFrame:
    """Rows that share the values of the columns ``same`` with another row."""
    return rows.join(rows.groupBy(*same).agg(F.count("*").alias("times")).where("times > 1").select(*same), [*same], "left_semi")


def _count_strings(marks: DataFrame, with_text: Callable[..., DataFrame], length: int, width: int) -> DataFrame:
    """(gram, around, spans) of the surroundings that share a string of ``length`` bytes with other ones.

    Surroundings with an equal block have all its strings twice. One of them
    stands for all when strings are compared one by one, which is only done in
    blocks whose core occurs in another one.
    """
    blocks = stored(_blocks(with_text(marks), length, width), "mark-blocks")
    equal = _more_than_one(blocks, "gram", "block", "whole").select("gram", "around", "low", "high")
    kinds = blocks.groupBy("gram", "block", "whole").agg(F.min(F.struct("around", "low", "high", "core")).alias("one"))
    kinds = stored(kinds.select("gram", "block", "one.*"), "block-kinds")
    compared = _more_than_one(kinds, "gram", "block", "core").groupBy("gram", "around")
    compared = marks.join(compared.agg(F.collect_list(F.struct("low", "high")).alias("blocks")), ["gram", "around"])
    windows = stored(_windows(with_text(compared, "blocks"), length), "mark-strings")
    single = _more_than_one(windows, "gram", "low", "window").select("gram", "around", "low", F.col("low").alias("high"))
    found = equal.unionByName(single).groupBy("gram", "around").agg(F.collect_list(F.struct("low", "high")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_merged([(-f["high"], length - f["low"]) for f in row]) for row in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "around", "spans"])

    return found.mapInArrow(run, "gram long, around long, spans array<array<long>>")


def _compare(contexts: DataFrame, length: int) -> DataFrame:
    """(gram, around, spans) of the contexts that share a stretch with another one of their mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        row = next(rows, None)
        out: list[list] = [[], [], []]
        while row:
            gram, names, held = row[0], [], []
            while row and row[0] == gram:
                names.append(row[1])
                held.append((row[2], row[3]))
                row = next(rows, None)
            for name, spans in zip(names, repeated_stretches(held, length)):
                if spans:
                    for column, value in zip(out, (gram, name, _merged(spans))):
                        column.append(value)
            if len(out[0]) > 4096 or not row:
                types = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], ["gram", "around", "spans"])
                out = [[], [], []]

    grouped = contexts.repartition("gram").sortWithinPartitions("gram")
    return grouped.mapInArrow(run, "gram long, around long, spans array<array<long>>")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, length: int = 400, width: int = 100,
    crowd: int = 1000,
) -> DataFrame:
    """What is left of each text without the bytes in any string of ``length`` bytes that starts twice.

    Strings are compared as UTF-8 over the whole corpus, the same document
    included, and may overlap; null texts are empty. Returns the identifier,
    ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed),
    ``kept`` (the bytes left, binary) and ``kept_sha256`` for every row.

    Marks of ``width`` bytes with more than ``crowd`` different surroundings are
    settled by counting strings, others by sorting; the result is the same.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.unhex(F.md5(text)).alias("key"), text.cast("binary").alias("text"))
    texts = rows.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = stored_by(texts, "different-texts", "key")
    found = stored(_mark_texts(texts, length, width), "text-marks")
    kinds = stored(
        found.groupBy("gram", "around").agg(F.sum("copies").alias("times"), F.min(F.struct("key", "at")).alias("first")),
        "mark-kinds",
    )
    crowded = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where(F.col("kinds") > crowd).select("gram")
    crowded = broadcast_if_small(crowded, materialize=True)
    few = kinds.join(crowded, "gram", "left_anti")
    few = few.withColumn("kinds", F.count("*").over(Window.partitionBy("gram"))).where("kinds > 1")

    def with_text(marks: DataFrame, *more: str) -> DataFrame:
        """(text, wanted): the texts that hold the first of each surroundings, with their places."""
        wanted = marks.groupBy(F.col("first.key").alias("key")).agg(
            F.collect_list(F.struct("first.at", "gram", "around", *more)).alias("wanted")
        )
        return texts.join(wanted, "key").select("text", "wanted")

    many = _count_strings(kinds.join(crowded, "gram", "left_semi"), with_text, length, width)
    spans = _compare(_surroundings(with_text(few), length, width), length).unionByName(many)
    # Surroundings that occur twice as a whole are repeated from end to end.
    settled = kinds.where("times > 1").select("gram", "around", F.lit(None).cast("array<array<long>>").alias("spans"))
    partly = spans.join(settled.select("gram", "around"), ["gram", "around"], "left_anti")
    decided = stored(settled.unionByName(partly), "mark-spans")
    repeated = (
        found.join(decided, ["gram", "around"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("at", "spans")).alias("repeated"))
    )
    span = length - width + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, places in zip(batch.column(1), batch.column(2)):
                data = data.as_py()
                spans = []
                for mark in places.as_py() or []:
                    at = mark["at"]
                    whole = [[max(at - span + 1, 0) - at, min(at + length, len(data)) - at]]
                    spans += [(at + a, at + b) for a, b in mark["spans"] or whole if b - a >= length]
                spans = _merged(spans)
                ends = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                out.append((len(data), len(data) - len(kept), len(spans), kept, hashlib.sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["key", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    joined = texts.join(stored(repeated, "text-repeats"), "key", "left").select("key", "text", "repeated")
    done = joined.mapInArrow(
        cut, "key binary, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
    return rows.select("id", "key").join(done, "key").drop("key").withColumnRenamed("id", id_column)
