"""Consumer progress: committed positions, unread records, lag, restart points.

A consumer group's position in a partition is the ``next_offset`` of its
latest commit there (greatest ``committed_at``, then greatest
``next_offset``); without a commit it starts at the beginning (offset 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.config import cut_lineage
from recordflow.operators.ordered import bucketed_scan, number_bucket, time_bucket
from recordflow.operators.sizing import broadcast_if_small

TRIPLE = ["group_id", "topic", "partition"]


def committed_positions(commits: DataFrame) -> DataFrame:
    """Current commit of every (group, topic, partition) with commit count and rewind flag."""
    agg = commits.groupBy(*TRIPLE).agg(
        F.max(F.struct("committed_at", "next_offset")).alias("_cur"),
        F.count(F.lit(1)).alias("commits"),
        F.max("next_offset").alias("_high"),
    )
    return agg.select(
        *TRIPLE,
        F.col("_cur.next_offset").alias("next_offset"),
        F.col("_cur.committed_at").alias("committed_at"),
        "commits",
        (F.col("_cur.next_offset") < F.col("_high")).alias("rewound"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, next_offset) of each latest commit."""
    return committed_positions(commits).select(*TRIPLE, "next_offset")


def partitions_of(catalog: DataFrame) -> DataFrame:
    """One row per (topic, partition) of the catalog, with the topic's settings."""
    return catalog.select(
        "topic",
        F.explode(F.sequence(F.lit(0), F.col("partition_count") - 1)).alias("partition"),
        "partition_count",
        "cleanup_policy",
    ).where(F.col("partition_count") > 0)


def group_start_positions(
    commits: DataFrame, catalog: DataFrame, group_id: str | None = None, topic: str | None = None
) -> DataFrame:
    """Start position of each group on every partition of each topic it commits for.

    Partitions without a commit start at 0. Columns group_id, topic,
    partition, position.
    """
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    if topic is not None:
        commits = commits.where(F.col("topic") == topic)
    read = commits.select("group_id", "topic").distinct()
    parts = read.join(broadcast_if_small(partitions_of(catalog).select("topic", "partition")), "topic")
    return parts.join(latest_commits(commits), TRIPLE, "left").select(
        *TRIPLE, F.coalesce(F.col("next_offset"), F.lit(0).cast("bigint")).alias("position")
    )


def unread(records: DataFrame, positions: DataFrame, *, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Records at or past each reader's position: one row per (reader, record).

    ``positions`` has topic, partition, position and any reader columns;
    ``records`` is de-duplicated. Positions past the end give nothing.
    """
    pos = broadcast_if_small(positions, max_broadcast_rows)
    cond = (
        (records["topic"] == pos["topic"])
        & (records["partition"] == pos["partition"])
        & (records["offset"] >= pos["position"])
    )
    extra = [c for c in positions.columns if c not in ("topic", "partition", "position")]
    return records.join(pos, cond, "inner").select(
        *[pos[c] for c in extra], *[records[c] for c in records.columns]
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """(topic, partition, end_offset): greatest offset + 1 of each partition with records."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset")
    )


def per_interval(records: DataFrame, positions: DataFrame, keys: Sequence[str], *figures: Column) -> DataFrame:
    """``figures`` of the records between neighbouring positions of their partition.

    ``positions`` has topic, partition and ``next_offset``, a few per
    partition. Records are grouped by ``keys`` and ``from_position``, the
    greatest position at or below their offset (NULL below all). What any reader
    has still to read is then a sum over intervals, so the records are read
    once however many readers there are.
    """
    cuts = positions.groupBy("topic", "partition").agg(F.collect_set("next_offset").alias("_cuts"))
    cut = F.array_max(F.filter("_cuts", lambda c: c <= F.col("offset")))
    placed = records.join(broadcast_if_small(cuts, materialize=True), ["topic", "partition"], "left")
    return placed.groupBy(*keys, cut.alias("from_position")).agg(*figures)


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group trails each partition it committed for."""
    pos = latest_commits(commits).withColumnRenamed("next_offset", "committed")
    parts = cut_lineage(
        per_interval(
            records.select("topic", "partition", "offset"),
            latest_commits(commits),
            ["topic", "partition"],
            F.count(F.lit(1)).alias("records"),
            (F.max("offset") + 1).alias("end"),
        )
    )
    waiting = F.when(F.col("from_position") >= F.col("committed"), F.col("records"))
    lag = F.col("end_offset") - F.col("committed")
    return (
        pos.join(parts, ["topic", "partition"], "left")
        .groupBy(*TRIPLE, "committed")
        .agg(F.max("end").alias("end_offset"), F.coalesce(F.sum(waiting), F.lit(0)).alias("pending_records"))
        .select(
            *TRIPLE,
            "committed",
            "end_offset",
            F.when(lag > 0, lag).otherwise(F.lit(0).cast("bigint")).alias("offset_lag"),
            "pending_records",
        )
    )


def commit_delays(commits: DataFrame, records: DataFrame, *, offset_bucket: int = 1_000_000) -> DataFrame:
    """For every distinct commit, how long the next record had been waiting when it was made.

    The next record is the one with the least offset at or above
    ``next_offset``. If it is not older than the commit, or there is none, the group had
    caught up: ``waiting_since`` is NULL and ``delay_us`` 0. Each partition is scanned once
    from its end, in offset ranges, so neither a long partition nor many
    commits meet in one task.
    """
    none = F.lit(None)
    events = records.select(
        "topic", "partition", (-F.col("offset")).alias("_back"), F.lit(0).alias("_commit"), "timestamp",
        none.cast("string").alias("group_id"), none.cast("timestamp").alias("committed_at"),
    ).unionByName(
        commits.distinct().select(
            "topic", "partition", (-F.col("next_offset")).alias("_back"), F.lit(1).alias("_commit"),
            none.cast("timestamp").alias("timestamp"), "group_id", "committed_at",
        )
    )
    scanned = bucketed_scan(
        events,
        ["topic", "partition"],
        ["_back", "_commit"],
        number_bucket(F.col("_back"), offset_bucket),
        max_before={"_next": F.when(F.col("_commit") == 0, F.struct("_back", "timestamp"))},
    ).where(F.col("_commit") == 1)
    since = F.col("_next.timestamp")
    waiting = F.when(since <= F.col("committed_at"), since)
    delay = F.unix_micros("committed_at") - F.unix_micros("waiting_since")
    return scanned.select(
        *TRIPLE, "committed_at", (-F.col("_back")).alias("next_offset"), waiting.alias("waiting_since")
    ).withColumn("delay_us", F.coalesce(delay, F.lit(0).cast("bigint")))


def rereads(commits: DataFrame, *, slice_micros: int = 86_400_000_000) -> DataFrame:
    """The offset ranges that groups read more than once because they moved back.

    A group reads from the beginning to its first commit, from each commit to
    the next one if that is higher, and from the last one on. Returns the triple,
    ``from_offset``, ``upto`` (exclusive; NULL for the end) and ``reads``, 2 or more.

    Stretches that follow each other cancel out where they touch, so only the
    points where a group moved back are brought together.
    """
    made = commits.select(*TRIPLE, "committed_at", "next_offset").distinct()
    ordered = bucketed_scan(
        made, TRIPLE, ["committed_at", "next_offset"], time_bucket(F.col("committed_at"), slice_micros),
        rank="_rank", next_value={"_next": F.col("next_offset")},
    )

    def point(offset: Column, change: int, when: Column) -> Column:
        return F.when(when, F.struct(offset.cast("bigint").alias("at"), F.lit(change).alias("change")))

    at, following, first = F.col("next_offset"), F.col("_next"), F.col("_rank") == 1
    points = F.array(
        point(F.lit(0), 1, first & (at > 0)), point(at, -1, first & (at > 0)),
        point(at, 1, following.isNull() | (following > at)), point(following, -1, following > at),
    )
    turns = ordered.select(*TRIPLE, F.explode(F.array_compact(points)).alias("_p")).groupBy(*TRIPLE, "_p.at")
    turns = turns.agg(F.sum("_p.change").alias("change")).where(F.col("change") != 0)
    onward = Window.partitionBy(*TRIPLE).orderBy("at")
    return turns.select(
        *TRIPLE, F.col("at").alias("from_offset"), F.lead("at").over(onward).alias("upto"),
        F.sum("change").over(onward).alias("reads"),
    ).where(F.col("reads") >= 2)


def within_ranges(rows: DataFrame, ranges: DataFrame, *, block_bits: int = 10) -> DataFrame:
    """``rows`` with every range of offsets that holds them, once for each record and range.

    ``ranges`` has topic, partition, ``from_offset``, ``upto`` (exclusive; NULL
    for the end) and columns to add; ``rows`` may hold repeated deliveries.

    Offsets are cut into blocks of 2**``block_bits``. Ranges are first brought to the blocks
    that they meet and that hold rows, so a row is compared with the ranges of
    its block only, however many its partition has. For that, a range looks
    for blocks in stretches at least as long as itself, of which it meets two at most.
    """
    top = (1 << 63 - block_bits) - 1
    lengths = list(range(0, 63 - block_bits + 4, 4))
    blocks = rows.select("topic", "partition", F.shiftright("offset", block_bits).alias("_block")).distinct()
    blocks = blocks.withColumn("_length", F.explode(F.array(*map(F.lit, lengths))))
    placed = (
        ranges.withColumn("_first", F.shiftright("from_offset", block_bits))
        .withColumn("_last", F.coalesce(F.shiftright(F.col("upto") - 1, block_bits), F.lit(top)))
        .withColumn("_length", (F.ceil(F.log2(F.col("_last") - F.col("_first") + 1) / 4) * 4).cast("int"))
        .withColumn("_stretch", F.explode(F.expr("sequence(shiftright(_first, _length), shiftright(_last, _length))")))
    )
    met = placed.join(
        blocks.withColumn("_stretch", F.expr("shiftright(_block, _length)")),
        ["topic", "partition", "_length", "_stretch"],
    ).where(F.col("_block").between(F.col("_first"), F.col("_last")))
    met = broadcast_if_small(met.drop("_length", "_stretch", "_first", "_last"), materialize=True)
    found = rows.withColumn("_block", F.shiftright("offset", block_bits)).join(met, ["topic", "partition", "_block"])
    inside = (F.col("offset") >= F.col("from_offset")) & (F.col("upto").isNull() | (F.col("offset") < F.col("upto")))
    # The block stays among the compared columns: the rows are already dealt by it.
    return found.where(inside).distinct().drop("_block")


def unread_counts(records: DataFrame, positions: DataFrame) -> DataFrame:
    """``positions`` (group_id, topic, partition, position) with ``unread``: the records at or past each."""
    cuts = positions.withColumnRenamed("position", "next_offset")
    parts = per_interval(
        records.select("topic", "partition", "offset"), cuts, ["topic", "partition"], F.count(F.lit(1)).alias("records")
    )
    waiting = F.when(F.col("from_position") >= F.col("position"), F.col("records"))
    return positions.join(cut_lineage(parts), ["topic", "partition"], "left").groupBy(*TRIPLE).agg(
        F.coalesce(F.sum(waiting), F.lit(0)).alias("unread")
    )


def balance(
    unread: dict[tuple, int], workers: list[str], held: dict[tuple, str] | None = None
) -> dict[tuple, str]:
    """A worker for every partition, so that none could hand one over and still have more than the taker.

    Partitions stay with the worker that ``held`` them while that is so. New
    ones go to the least loaded worker, largest first; then partitions move, the
    largest that helps first, from any worker to the least loaded one.
    """
    given = {p: w for p, w in (held or {}).items() if p in unread and w in workers}
    load = dict.fromkeys(workers, 0)
    for part, worker in given.items():
        load[worker] += unread[part]
    count = {w: sum(g == w for g in given.values()) for w in workers}
    for part in sorted(unread.keys() - given.keys(), key=lambda p: (-unread[p], p)):
        worker = min(workers, key=lambda w: (load[w], count[w]))
        given[part] = worker
        load[worker] += unread[part]
        count[worker] += 1
    while True:
        least = min(workers, key=lambda w: load[w])
        helpful = [p for p, w in given.items() if 0 < unread[p] < load[w] - load[least]]
        if not helpful:
            return given
        part = max(helpful, key=lambda p: (unread[p], p))
        load[given[part]] -= unread[part]
        load[least] += unread[part]
        given[part] = least


def carried_positions(commits: DataFrame, moved: DataFrame, partition_count: int) -> DataFrame:
    """Each group's position on every partition of a topic whose records were moved.

    ``moved`` holds the records with their new ``partition`` and ``offset`` and
    the ``old_partition`` and ``old_offset`` that the commits speak of. A group
    continues at its first unread record, or at the partition's end; records
    after it that it has read already are read again, none is skipped.
    Returns group_id, partition, next_offset and ``unread`` records.
    """
    positions = cut_lineage(latest_commits(commits))
    parts = cut_lineage(
        per_interval(
            moved.select(
                "topic", F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
                F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"),
            ),
            positions,
            ["topic", "partition", "new_partition"],
            F.count(F.lit(1)).alias("records"),
            F.min("new_offset").alias("first"),
        )
    )
    groups = commits.select("group_id", "topic").distinct()
    slots = groups.withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partition_count - 1))))
    waiting = F.col("next_offset").isNull() | (F.col("from_position") >= F.col("next_offset"))
    return (
        slots.join(parts, ["topic", "new_partition"], "left")
        .join(positions, TRIPLE, "left")
        .groupBy("group_id", F.col("new_partition").alias("partition"))
        .agg(
            F.coalesce(F.min(F.when(waiting, F.col("first"))), F.sum("records"), F.lit(0)).alias("next_offset"),
            F.coalesce(F.sum(F.when(waiting, F.col("records"))), F.lit(0)).alias("unread"),
        )
    )


def positions_for_time(records: DataFrame, instant: Column) -> DataFrame:
    """Per partition, the least offset whose record time is at or after ``instant``."""
    return records.groupBy("topic", "partition").agg(
        F.min(F.when(F.col("timestamp") >= instant, F.col("offset"))).alias("offset")
    )


def read_positions(records: DataFrame) -> DataFrame:
    """Next offset to read in each partition once everything present is read."""
    return end_offsets(records).withColumnRenamed("end_offset", "next_offset")


def progress_after(read: DataFrame, group_id: str, committed_at: Column | None = None) -> DataFrame:
    """New commits after reading ``read``: greatest offset read + 1 per partition."""
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        "next_offset",
        (committed_at if committed_at is not None else F.current_timestamp()).alias("committed_at"),
    )
