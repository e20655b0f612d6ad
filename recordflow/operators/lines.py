"""Text files as lines, and lines as records.

A file is read from a snapshot of its bytes. One leading UTF-8 byte-order
mark is dropped; a line ends at LF, CR or CRLF (CRLF is one end); empty
lines count; a last piece without an end is a line; an empty file has no
lines. A file's position is the number of lines already read from it.
Splitting runs in the JVM with built-in string functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.ordered import bucketed_scan, time_bucket
from recordflow.operators.sizing import broadcast_if_small

# One line end: CRLF, CR or LF.
LINE_END = "\r\n|\r|\n"
BYTE_ORDER_MARK = "\ufeff"
# The same in bytes; a CR at the very end may be half of a CRLF.
_ENDED = re.compile(rb"\r\n|\r(?!\Z)|\n")
DAY_MICROS = 86_400 * 1_000_000


def file_text(content: Column) -> Column:
    """The file's text with one leading byte-order mark removed (bytes kept as they are)."""
    text = content.cast("string")
    return F.when(F.startswith(text, F.lit(BYTE_ORDER_MARK)), F.substr(text, F.lit(2))).otherwise(text)


def is_valid_text(content: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def line_count(text: Column) -> Column:
    """Number of lines: line ends, plus one for a non-empty last piece without an end."""
    ends = F.regexp_count(text, F.lit(LINE_END)).cast("bigint")
    open_tail = (F.length(text) > 0) & ~F.endswith(text, F.lit("\n")) & ~F.endswith(text, F.lit("\r"))
    return ends + F.when(open_tail, F.lit(1)).otherwise(F.lit(0))


def lines_between(text: Column, after: Column, upto: Column) -> Column:
    """Array of (position, value) for lines numbered in (after, upto]."""
    pieces = F.split(text, LINE_END, -1)
    start = F.greatest(after, F.lit(0).cast("bigint"))
    count = upto - start
    chosen = F.when(count > 0, F.slice(pieces, (start + 1).cast("int"), count.cast("int"))).otherwise(
        F.array().cast("array<string>")
    )
    return F.transform(
        chosen, lambda value, i: F.struct((start + i + 1).cast("bigint").alias("position"), value.alias("value"))
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each file's latest snapshot (greatest read_at).

    Only (filename, read_at) pairs are aggregated and joined back, so file
    contents are never shuffled when the pairs are few enough to broadcast.
    """
    latest = snapshots.groupBy("filename").agg(F.max("read_at").alias("read_at"))
    return snapshots.join(broadcast_if_small(latest), ["filename", "read_at"])


def with_stored_positions(files: DataFrame, positions: DataFrame) -> DataFrame:
    """Attach ``stored_position`` (NULL when the file has none stored)."""
    stored = positions.select("filename", F.col("position").alias("stored_position"))
    return files.join(broadcast_if_small(stored), "filename", "left")


def new_lines(files: DataFrame, after: Column, topic: str | None = None) -> DataFrame:
    """Lines numbered above ``after`` of valid files: filename, position, value (+ topic, key)."""
    text = file_text(F.col("content"))
    exploded = files.where(is_valid_text(F.col("content"))).select(
        "filename",
        "read_at",
        F.explode(lines_between(text, after, line_count(text))).alias("_line"),
    )
    out = exploded.select("filename", "read_at", "_line.position", "_line.value")
    if topic is not None:
        out = out.select(
            "filename", "position", F.lit(topic).alias("topic"),
            F.lit(None).cast("string").alias("key"), "value",
        )
    return out


def snapshot_counts(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: filename, read_at, lines and whether the bytes are valid UTF-8."""
    text = file_text(F.col("content"))
    return snapshots.select(
        "filename", "read_at", line_count(text).alias("lines"),
        is_valid_text(F.col("content")).alias("valid"),
    )


def replay_plan(snapshots: DataFrame, positions: DataFrame, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Per snapshot, where the line reader stands before and after reading it.

    Columns filename, read_at, lines, valid, before, after, stopped: the
    position before the read (stored start, raised by every earlier read's
    line count), after it, and whether an earlier or this read was invalid
    UTF-8 (the file stops there). Scanned per file by time slices.
    """
    counts = snapshot_counts(snapshots)
    scanned = bucketed_scan(
        counts,
        ["filename"],
        ["read_at"],
        time_bucket(F.col("read_at"), bucket_micros),
        max_before={"_prior_lines": F.col("lines"), "_prior_invalid": (~F.col("valid")).cast("int")},
    )
    start = F.coalesce(F.col("stored_position"), F.lit(0).cast("bigint"))
    planned = with_stored_positions(scanned, positions)
    before = F.greatest(start, F.coalesce(F.col("_prior_lines"), F.lit(0).cast("bigint")))
    stopped = (F.coalesce(F.col("_prior_invalid"), F.lit(0)) > 0) | ~F.col("valid")
    return planned.select(
        "filename", "read_at", "lines", "valid",
        before.alias("before"),
        F.greatest(before, F.col("lines")).alias("after"),
        stopped.alias("stopped"),
    )


def replay(
    snapshots: DataFrame,
    positions: DataFrame,
    bucket_micros: int = DAY_MICROS,
    plan: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(emitted lines, final positions) of replaying every read of every file in time order.

    ``plan`` is ``replay_plan(snapshots, positions)`` when already computed.
    """
    if plan is None:
        plan = replay_plan(snapshots, positions, bucket_micros)
    emitting = plan.where(~F.col("stopped") & (F.col("lines") > F.col("before"))).select(
        "filename", "read_at", "before"
    )
    with_content = snapshots.join(broadcast_if_small(emitting), ["filename", "read_at"])
    text = file_text(F.col("content"))
    emitted = with_content.select(
        "filename", "read_at", F.explode(lines_between(text, F.col("before"), line_count(text))).alias("_l")
    ).select("filename", F.col("_l.position").alias("position"), "read_at", F.col("_l.value").alias("value"))
    final = plan.where(~F.col("stopped")).groupBy("filename").agg(F.max("after").alias("position"))
    started = with_stored_positions(plan.select("filename").distinct(), positions)
    final = started.join(final, "filename", "left").select(
        "filename",
        F.greatest(
            F.coalesce(F.col("position"), F.lit(0).cast("bigint")),
            F.coalesce(F.col("stored_position"), F.lit(0).cast("bigint")),
        ).alias("position"),
    )
    return emitted, final


def backlog(snapshots: DataFrame, positions: DataFrame) -> DataFrame:
    """Per file: latest read, its line count, stored position, lines waiting, past end."""
    latest = snapshot_counts(latest_snapshots(snapshots))
    joined = with_stored_positions(latest, positions)
    pos = F.coalesce(F.col("stored_position"), F.lit(0).cast("bigint"))
    pending = F.col("lines") - pos
    return joined.select(
        "filename",
        F.col("read_at").alias("latest_read_at"),
        "lines",
        "stored_position",
        F.when(pending > 0, pending).otherwise(F.lit(0).cast("bigint")).alias("pending_lines"),
        F.coalesce(F.col("stored_position") > F.col("lines"), F.lit(False)).alias("past_end"),
    )


def truncations(snapshots: DataFrame, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Reads at which a file held fewer lines than at its previous read."""
    counts = snapshot_counts(snapshots)
    scanned = bucketed_scan(
        counts,
        ["filename"],
        ["read_at"],
        time_bucket(F.col("read_at"), bucket_micros),
        max_before={"_previous": F.struct("read_at", "lines")},
    )
    return scanned.where(F.col("lines") < F.col("_previous.lines")).select(
        "filename", "read_at", F.col("_previous.lines").alias("previous_lines"), "lines"
    )


def glob_filter(pattern: str) -> Column:
    """Filenames matching a glob pattern (``*`` any text, ``?`` one character, line breaks included)."""
    regex = "".join(
        ".*" if ch == "*" else "." if ch == "?" else "\\" + ch if not ch.isalnum() else ch for ch in pattern
    )
    return F.col("filename").rlike(f"(?s)\\A{regex}\\z")


def complete_lines(content: bytes, position: int = 0) -> Iterator[tuple[int, int, str | None]]:
    """(first byte, byte after the line end, text) of each ended line of a file from ``position`` on.

    A last piece without its end is left for a later read, and so is a CR at the very
    end, which may be half of a CRLF. The text leaves out a byte-order mark at
    the beginning of the file; it is None where the bytes are not valid UTF-8.
    """
    for end in _ENDED.finditer(content, position):
        line = content[position : end.start()]
        if position == 0:
            line = line.removeprefix(b"\xef\xbb\xbf")
        try:
            text = line.decode("utf-8")
        except UnicodeDecodeError:
            text = None
        yield position, end.end(), text
        position = end.end()
