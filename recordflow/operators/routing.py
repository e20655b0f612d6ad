"""Route records to partitions and give them offsets, as a producer would.

Keyed records go to ``murmur2(key) mod partition_count``; keyless ones to a
partition spread by a hash of their identity, so a re-run picks the same
one. The pinned router of the custom partitioner rejects keyless records and
sends chosen keys to fixed partitions.

Offsets are consecutive per (topic, partition) in a given order, starting at
the partition's current end. They are numbered by an ordered scan split into
ranges of the ordering id, so a partition that receives a large share of the
records is still numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.hashing import key_hash, partition_for_key, spread_partition
from recordflow.operators.ordered import bucketed_scan, number_bucket
from recordflow.operators.sizing import broadcast_if_small

# Error of a keyless record under the pinned router.
NEED_KEY = "Need Message Key"
# Error of a request to a topic that the catalog does not name.
UNKNOWN_TOPIC = "Unknown Topic"
# Keys the pinned router sends to a fixed partition.
PINNED_KEYS = {"message-key": 0}


def with_partition_count(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``partition_count`` from the topic catalog (one row per topic)."""
    return df.join(broadcast_if_small(catalog.select("topic", "partition_count")), "topic", "left")


def route_default(df: DataFrame, partition_count: Column | int, *spread: Column) -> Column:
    """Default routing: key hash mod n, or a repeatable spread for keyless records."""
    spread_cols = list(spread) or [F.col("topic"), F.col("partition"), F.col("offset")]
    return F.when(
        F.col("key").isNotNull(), partition_for_key(F.col("key"), partition_count)
    ).otherwise(spread_partition(partition_count, *spread_cols))


def route_pinned(partition_count: Column | int, pinned: Mapping[str, int] = PINNED_KEYS) -> tuple[Column, Column]:
    """(partition, error) of the pinned router: keyless rejected, pinned keys fixed, others hashed."""
    n = partition_count if isinstance(partition_count, Column) else F.lit(partition_count)
    partition = F.when(F.col("key").isNull(), F.lit(None).cast("int"))
    for key, part in pinned.items():
        partition = partition.when(F.col("key") == F.lit(key), F.lit(part))
    partition = partition.otherwise(F.pmod(key_hash(F.col("key")), n.cast("int")).cast("int"))
    error = F.when(F.col("key").isNull(), F.lit(NEED_KEY))
    return partition, error


def assign_offsets(
    routed: DataFrame,
    ends: DataFrame,
    order_by: str,
    *,
    id_bucket: int = 1_000_000,
) -> DataFrame:
    """Give routed rows consecutive offsets per (topic, partition) in ``order_by`` order.

    ``ends`` holds (topic, partition, end_offset); partitions without an
    entry start at 0. ``order_by`` must be unique within a partition.
    """
    numbered = bucketed_scan(
        routed,
        ["topic", "partition"],
        [order_by],
        number_bucket(F.col(order_by), id_bucket),
        rank="_rank",
    )
    with_end = numbered.join(broadcast_if_small(ends, materialize=True), ["topic", "partition"], "left")
    offset = F.coalesce(F.col("end_offset"), F.lit(0).cast("bigint")) + F.col("_rank") - 1
    return with_end.withColumn("offset", offset.cast("bigint")).drop("_rank", "end_offset")
