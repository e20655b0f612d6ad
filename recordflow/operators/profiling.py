"""Profiles and checks of record logs: what partitions hold and what is wrong.

Every figure is an aggregation with map-side partial aggregation, or a scan
split by offset ranges, so hot keys and hot partitions are reduced in
parallel before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.hashing import key_hash
from recordflow.functions.text import normal_key
from recordflow.operators.ordered import bucketed_scan, number_bucket
from recordflow.operators.progress import partitions_of
from recordflow.operators.records import content_hashes
from recordflow.operators.sizing import broadcast_if_small
from recordflow.schema import POSITION

OFFSET_BUCKET = 1_000_000


def partition_sizes(rows: DataFrame) -> DataFrame:
    """Per (topic, partition): records, and bytes of their keys and values.

    ``rows`` are the rows as delivered. Copies are dropped by position and
    hashes of the content, so only numbers are shuffled.
    """
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    records = rows.select(*POSITION, size.alias("_bytes"), *content_hashes("key", "value")).distinct()
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bytes").cast("bigint").alias("bytes")
    )


def topic_listing(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Every catalog topic and partition with its settings and what the logs hold."""
    stats = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return partitions_of(catalog).join(stats, ["topic", "partition"], "left").select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        "partition_count",
        "cleanup_policy",
        F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records"),
        "first_offset",
        "last_offset",
    )


def offset_continuity(rows: DataFrame) -> DataFrame:
    """Per partition: deliveries, records, repeats, offset range, gaps and conflicts.

    ``rows`` are the rows as delivered. A conflict is an offset delivered
    with differing content.
    """
    # Content is compared by hashes, so the one wide shuffle carries only numbers.
    hashed = rows.select(*POSITION, *content_hashes("key", "value", "timestamp"))
    differs = (F.min("_hash_1") != F.max("_hash_1")) | (F.min("_hash_2") != F.max("_hash_2"))
    per_offset = hashed.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_rows"), differs.cast("int").alias("_conflict")
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("delivered_rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("_conflict").cast("bigint").alias("conflicts"),
    )
    return agg.select(
        "topic",
        "partition",
        "delivered_rows",
        "records",
        (F.col("delivered_rows") - F.col("records")).alias("repeated_rows"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "conflicts",
    )


def late_records(records: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Records older than some earlier record of their partition, and by how much.

    ``records`` may hold repeated deliveries: each position is reported once,
    and the scan drops the copies itself instead of shuffling for them first.
    """
    scanned = bucketed_scan(
        records.select(*POSITION, "timestamp"),
        ["topic", "partition"],
        ["offset"],
        number_bucket(F.col("offset"), offset_bucket),
        max_before={"prior_max": F.col("timestamp")},
        drop_repeats=True,
    )
    return scanned.where(F.col("timestamp") < F.col("prior_max")).select(
        *POSITION,
        "timestamp",
        "prior_max",
        (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("lateness_us"),
    )


def partition_skew(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Per partition of each catalog topic with records: records, bytes, share and skew."""
    stats = partition_sizes(rows)
    totals = stats.groupBy("topic").agg(F.sum("records").alias("_topic_records"))
    parts = partitions_of(catalog).join(totals, "topic")
    out = parts.join(stats, ["topic", "partition"], "left")
    n = F.coalesce(F.col("records"), F.lit(0).cast("bigint"))
    return out.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        n.alias("records"),
        F.coalesce(F.col("bytes"), F.lit(0).cast("bigint")).alias("bytes"),
        (n / F.col("_topic_records")).cast("double").alias("share"),
        (n / (F.col("_topic_records") / F.col("partition_count"))).cast("double").alias("skew"),
    )


def hot_keys(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys with most records per topic, with their share of the topic.

    Spark limits the ranking window per map task before the shuffle, so only
    a few candidates per task and topic travel.
    """
    counts = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_all"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    keyed = counts.where(F.col("key").isNotNull())
    ranked = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("_all")).cast("double").alias("share"),
    )


def routing_mismatches(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Keyed records outside the partition the default key routing assigns."""
    keyed = records.where(F.col("key").isNotNull()).join(
        broadcast_if_small(catalog.select("topic", "partition_count")), "topic"
    )
    expected = F.pmod(key_hash(F.col("key")), F.col("partition_count")).cast("int")
    return keyed.withColumn("expected_partition", expected).where(
        F.col("partition") != F.col("expected_partition")
    ).select(*POSITION, "key", "expected_partition")


def record_problems(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows (distinct content) with the array ``reasons`` of rules they break.

    One shuffle by position: within a position the rows are sorted by
    content, exact copies are dropped by comparing each row with the one
    before, and the number of distinct versions is the highest dense rank.
    """
    position_known = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    # Rows without a full position cannot conflict; spreading them by a row hash
    # keeps them from gathering in one window partition.
    spread = F.when(position_known, F.lit(0).cast("bigint")).otherwise(
        F.xxhash64("key", "value", "topic", "partition", "offset", "timestamp")
    )
    content = F.struct("key", "value", "timestamp")
    group = [spread.alias("_spread"), *[F.col(c) for c in POSITION]]
    in_position = Window.partitionBy("_spread", *POSITION).orderBy("key", "value", "timestamp")
    whole_position = Window.partitionBy("_spread", *POSITION)
    distinct_rows = (
        rows.select(*group, "key", "value", "timestamp")
        .withColumn("_prev", F.lag(content).over(in_position))
        .withColumn("_version", F.dense_rank().over(in_position))
        .withColumn("_versions", F.max("_version").over(whole_position))
        .where(~F.coalesce(F.col("_prev") == content, F.lit(False)))
        .drop("_spread", "_prev", "_version")
    )
    cat = broadcast_if_small(catalog.select("topic", F.col("partition_count").alias("_n")))
    checked = distinct_rows.join(cat, "topic", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_n").isNull(), F.lit("unknown_topic")),
            F.when(
                F.col("partition").isNull()
                | (F.col("partition") < 0)
                | (F.col("_n").isNotNull() & (F.col("partition") >= F.col("_n"))),
                F.lit("bad_partition"),
            ),
            F.when(F.col("offset").isNull() | (F.col("offset") < 0), F.lit("bad_offset")),
            F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")),
            F.when(F.col("_versions") > 1, F.lit("conflict")),
        )
    )
    return checked.withColumn("reasons", reasons).drop("_n", "_versions")


def repartition_movement(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Keys and records per topic that change partition when the count doubles."""
    per_key = records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    cat = broadcast_if_small(catalog.select("topic", "partition_count"))
    h = key_hash(F.col("key"))
    moved = F.pmod(h, F.col("partition_count")) != F.pmod(h, F.col("partition_count") * 2)
    flagged = per_key.join(cat, "topic").withColumn("_moved", moved)
    agg = flagged.groupBy("topic", "partition_count").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_moved"), F.lit(1))).alias("keys_moved"),
        F.coalesce(F.sum(F.when(F.col("_moved"), F.col("_n"))), F.lit(0)).cast("bigint").alias("records_moved"),
        F.sum("_n").alias("_keyed"),
    )
    return agg.select(
        "topic",
        "partition_count",
        (F.col("partition_count") * 2).alias("new_count"),
        "keys",
        "keys_moved",
        "records_moved",
        (F.col("records_moved") / F.col("_keyed")).cast("double").alias("moved_share"),
    )


def approx_distinct_keys(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL keys per topic."""
    return rows.groupBy("topic").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")
    )


def approx_length_quantiles(lengths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value length in UTF-16 units."""
    lengths = lengths.where(F.col("utf16_length").isNotNull()).select("topic", F.col("utf16_length").alias("_len"))
    agg = lengths.groupBy("topic").agg(
        F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return agg.select(
        "topic",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def near_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) shared by two or more distinct keys."""
    distinct_keys = keys.where(F.col("key").isNotNull()).select("key").distinct()
    grouped = distinct_keys.groupBy(normal_key(F.col("key")).alias("normal_key")).agg(
        F.array_sort(F.collect_list("key")).alias("variants")
    )
    return grouped.select(
        "normal_key", "variants", F.size("variants").cast("int").alias("variant_count")
    ).where(F.col("variant_count") >= 2)


def key_hashes(keys: DataFrame) -> DataFrame:
    """The routing hash of every distinct non-NULL key."""
    distinct_keys = keys.where(F.col("key").isNotNull()).select("key").distinct()
    return distinct_keys.select("key", key_hash(F.col("key")).alias("hash"))


def in_partitions(df: DataFrame, topic: str, partitions: list[int]) -> DataFrame:
    """Rows of ``topic`` in the given partitions."""
    cond: Column = (F.col("topic") == topic) & F.col("partition").isin(partitions)
    return df.where(cond)
