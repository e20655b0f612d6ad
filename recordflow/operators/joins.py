"""Stream-to-table joins with two time semantics.

- ``asof_join``: each stream record meets the table row its key had *at the
  record's time*: the latest table row by (timestamp, partition, offset) at
  or before it. Table rows at the same timestamp count as earlier.
- ``lookup_join``: each stream record meets the table's *current* row for a
  lookup key derived from the record, whatever its time.

Both are inner joins that skip stream records with a NULL key or value, and
emit at most one row per stream record. Neither may stand in for the other.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.config import cut_lineage
from recordflow.operators.changelog import latest_by_key
from recordflow.operators.ordered import (
    ADAPTIVE_BUCKET,
    adaptive_time_slices,
    bucketed_scan,
    time_bucket,
    with_adaptive_time_bucket,
    with_arrival,
)
from recordflow.operators.sizing import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, broadcast_if_small

HOUR_MICROS = 3_600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS
# Rows above which one key's time bucket is cut into finer slices.
SLICE_ROWS = 2_000_000
# Ordering time given to carried-in table state so it precedes every record.
_BEFORE_ALL = datetime(1, 1, 1, tzinfo=timezone.utc)


def send_to(order_value: Column, address_value: Column, separator: str = " send to ") -> Column:
    """The joiner of the order joins: ``ORDER send to ADDRESS``."""
    return F.concat(order_value, F.lit(separator), address_value)


def asof_join(
    stream: DataFrame,
    table: DataFrame,
    *,
    bucket_micros: int = HOUR_MICROS,
    initial: DataFrame | None = None,
    with_current: bool = False,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Attach to every stream row the table row of its key as of its timestamp.

    ``stream`` needs key, timestamp, partition, offset (other columns pass
    through; topic, when present, is part of a row's position); ``table``
    is a changelog with key, value, timestamp, partition, offset, NULL keys
    removed. ``initial`` (same columns as ``table``) is table state carried
    in from earlier input: it precedes every row, whatever its timestamp.

    Both inputs may hold repeated deliveries (exact copies of a position):
    a repeated table row changes no match, and a stream record delivered
    several times gives one output row, so neither side needs a separate
    de-duplication shuffle.

    Adds ``match`` (struct value, timestamp, partition, offset; NULL when the
    key had no row yet; ``match.value`` NULL when it was deleted) and
    ``key_known`` (the key has any table row at all). With ``with_current``
    also ``current_value``: the value of the key's current table row
    (highest offset, or by (timestamp, partition, offset) when its rows span
    partitions).

    Plan: one pass counts rows per (key, hour) (map-side, a small shuffle)
    to find slices holding more than ``slice_rows`` rows, which are cut
    finer; the rows are then shuffled once by (key, time slice) and scanned
    in time order within each slice. What earlier slices of a key contribute
    (their latest table row) is summarised from the table side only, one
    row per (key, slice), and joined back on the same keys. A key holding a
    large share of the stream is thus spread over many tasks, each with a
    bounded number of rows.
    """
    payload_cols = stream.columns
    stream_topic = F.col("topic") if "topic" in payload_cols else F.lit(None).cast("string")
    entry_type = "struct<_t:timestamp,partition:int,offset:bigint,value:string,timestamp:timestamp>"
    stream_rows = stream.select(
        F.col("key"),
        F.col("timestamp").alias("_ts"),
        F.lit(1).alias("_side"),
        stream_topic.alias("_tp"),
        F.col("partition").alias("_p"),
        F.col("offset").alias("_o"),
        F.lit(None).cast(entry_type).alias("_entry"),
        F.struct(*[F.col(c) for c in payload_cols]).alias("_payload"),
    )

    def table_rows(t: DataFrame, ordering_ts: Column) -> DataFrame:
        return t.select(
            F.col("key"),
            ordering_ts.alias("_ts"),
            F.lit(0).alias("_side"),
            F.lit(None).cast("string").alias("_tp"),
            F.col("partition").alias("_p"),
            F.col("offset").alias("_o"),
            F.struct(
                ordering_ts.alias("_t"),
                F.col("partition"),
                F.col("offset"),
                F.col("value"),
                F.col("timestamp"),
            ).alias("_entry"),
            F.lit(None).cast(stream_rows.schema["_payload"].dataType).alias("_payload"),
        )

    union = stream_rows.unionByName(table_rows(table, F.col("timestamp")))
    if initial is not None:
        union = union.unionByName(table_rows(initial, F.lit(_BEFORE_ALL)))

    rows, slices = adaptive_time_slices(
        union, ["key"], F.col("_ts"), coarse_micros=bucket_micros, max_rows=slice_rows
    )
    keys = ["key", ADAPTIVE_BUCKET]

    # Table side only: per (key, slice) its latest row and whole-key figures.
    is_table = F.col("_side") == 0
    figures = [F.max("_entry").alias("_s_max")]
    if with_current:
        figures += [
            F.max(F.struct("_o", "_p", F.col("_entry.value").alias("v"))).alias("_s_by_offset"),
            F.max(F.struct(F.col("_entry.timestamp"), "_p", "_o", F.col("_entry.value").alias("v"))).alias("_s_by_time"),
            F.min("_p").alias("_s_lo"),
            F.max("_p").alias("_s_hi"),
        ]
    summary = rows.where(is_table).groupBy(*keys).agg(*figures)
    across = Window.partitionBy("key").orderBy(ADAPTIVE_BUCKET)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("key")
    carry_cols = [
        *keys,
        F.max("_s_max").over(earlier).alias("_c_max"),
        F.max(F.col("_s_max").isNotNull()).over(whole).alias("_known"),
    ]
    if with_current:
        carry_cols += [
            F.max("_s_by_offset").over(whole).alias("_by_offset"),
            F.max("_s_by_time").over(whole).alias("_by_time"),
            F.min("_s_lo").over(whole).alias("_lo"),
            F.max("_s_hi").over(whole).alias("_hi"),
        ]
    carry = slices.join(summary, keys, "left").select(*carry_cols)

    # All rows, once shuffled by (key, slice), scanned in time order.
    inner = Window.partitionBy(*keys).orderBy("_ts", "_side", "_tp", "_p", "_o")
    position = F.struct("_ts", "_side", "_tp", "_p", "_o")
    scanned = (
        rows.withColumn("_in_max", F.max("_entry").over(inner.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_prev", F.lag(position).over(inner))
        .where((F.col("_side") == 1) & ~F.coalesce(F.col("_prev") == position, F.lit(False)))
        .join(carry, keys, "left")
    )

    latest = F.greatest(F.col("_in_max"), F.col("_c_max"))
    match = F.when(
        latest.isNotNull(),
        F.struct(
            latest["value"].alias("value"),
            latest["timestamp"].alias("timestamp"),
            latest["partition"].alias("partition"),
            latest["offset"].alias("offset"),
        ),
    )
    cols = [F.col(f"_payload.{c}").alias(c) for c in payload_cols]
    cols += [match.alias("match"), F.coalesce(F.col("_known"), F.lit(False)).alias("key_known")]
    if with_current:
        current = F.when(F.col("_lo") == F.col("_hi"), F.col("_by_offset.v")).otherwise(F.col("_by_time.v"))
        cols.append(current.alias("current_value"))
    return scanned.select(*cols)


def table_join(
    orders: DataFrame, addresses: DataFrame, *, bucket_micros: int = HOUR_MICROS,
    initial: DataFrame | None = None, topic: str = "order_join", slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Enrich orders with the address their key had at the order's time.

    ``orders`` and ``addresses`` are record rows, repeated deliveries
    allowed (each order is joined once). Emits key,
    value (``ORDER send to ADDRESS``), topic, timestamp, order_partition,
    order_offset for orders whose address exists and is not deleted.
    """
    probe = orders.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    table = addresses.where(F.col("key").isNotNull())
    joined = asof_join(probe, table, bucket_micros=bucket_micros, initial=initial, slice_rows=slice_rows)
    return joined.where(F.col("match.value").isNotNull()).select(
        "key",
        send_to(F.col("value"), F.col("match.value")).alias("value"),
        F.lit(topic).alias("topic"),
        "timestamp",
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
    )


def table_join_unmatched(
    orders: DataFrame, addresses: DataFrame, *, bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Orders the as-of join drops, with the first reason that applies.

    Reasons: null_key, null_value, unknown_key (no address row ever has the
    key), no_address_yet (none at or before the order), address_deleted.
    Repeated deliveries of an order give one row.
    """
    probe = orders.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    table = addresses.where(F.col("key").isNotNull())
    joined = asof_join(probe, table, bucket_micros=bucket_micros)
    position = [c for c in ("topic", "partition", "offset") if c in orders.columns]
    reason = (
        F.when(~F.col("key_known"), F.lit("unknown_key"))
        .when(F.col("match").isNull(), F.lit("no_address_yet"))
        .when(F.col("match.value").isNull(), F.lit("address_deleted"))
    )
    missing = joined.select(*position, "key", reason.alias("reason")).where(F.col("reason").isNotNull())
    invalid = orders.where(F.col("key").isNull() | F.col("value").isNull()).select(
        *position,
        "key",
        F.when(F.col("key").isNull(), F.lit("null_key")).otherwise(F.lit("null_value")).alias("reason"),
    ).distinct()
    return invalid.unionByName(missing).select(
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        "key",
        "reason",
    )


def asof_vs_current(
    orders: DataFrame, addresses: DataFrame, *, bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Orders whose address at order time differs from their key's current address."""
    probe = orders.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    table = addresses.where(F.col("key").isNotNull())
    joined = asof_join(probe, table, bucket_micros=bucket_micros, with_current=True)
    asof = F.col("match.value")
    current = F.col("current_value")
    return joined.where(~asof.eqNullSafe(current)).select(
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        "key",
        asof.alias("asof_address"),
        current.alias("current_address"),
    )


def late_address_corrections(
    orders: DataFrame, addresses: DataFrame, *, bucket_micros: int = HOUR_MICROS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Orders that were joined before an address change older than them had arrived.

    A row arrives at the greatest timestamp of its partition so far. The
    address written for an order is the latest by (timestamp, partition,
    offset) of those that had arrived by the order's time, the right one the latest
    of all at or before that time. Returns key, ``written_value``, ``value``
    (the right text), timestamp, order_partition and order_offset where they
    differ; a text is NULL where the join writes nothing.

    An order can differ only if a late row older than it was still to arrive at its time. The
    rows that came late are summed up as one span of time per key and day, from the first
    one's timestamp to the last one's arrival, and only orders within such a span are joined.
    """
    arrived = cut_lineage(with_arrival(addresses).where(F.col("key").isNotNull()))
    late = arrived.where(F.col("arrival") > F.col("timestamp")).groupBy(
        "key", time_bucket(F.col("timestamp"), DAY_MICROS).alias("day")
    ).agg(F.min("timestamp").alias("missing_from"), F.max("arrival").alias("missing_until"))
    late = broadcast_if_small(late.drop("day"), materialize=True)
    table = arrived.join(late, "key", "left_semi")
    missing = (
        (orders["key"] == late["key"])
        & (orders["timestamp"] >= late["missing_from"]) & (orders["timestamp"] < late["missing_until"])
    )
    probe = cut_lineage(orders.where(F.col("value").isNotNull()).join(late, missing, "left_semi"))
    right = asof_join(
        probe, table.drop("arrival"), bucket_micros=bucket_micros, slice_rows=slice_rows
    ).withColumnRenamed("match", "right_match").drop("key_known")

    # The address table as readers saw it: at each arrival the latest row known by then.
    row = F.struct("timestamp", "partition", "offset", "value")
    by_arrival = with_adaptive_time_bucket(
        table, ["key"], F.col("arrival"), coarse_micros=bucket_micros, max_rows=slice_rows
    )
    seen = bucketed_scan(
        by_arrival, ["key"], ["arrival", "partition", "offset"], F.col(ADAPTIVE_BUCKET), max_before={"_known": row}
    ).select(
        "key", F.greatest("_known", row)["value"].alias("value"), F.col("arrival").alias("timestamp"),
        "partition", "offset",
    )
    both = asof_join(right, seen, bucket_micros=bucket_micros, slice_rows=slice_rows)
    return both.select(
        "key",
        send_to(F.col("value"), F.col("match.value")).alias("written_value"),
        send_to(F.col("value"), F.col("right_match.value")).alias("value"),
        "timestamp",
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
    ).where(~F.col("written_value").eqNullSafe(F.col("value")))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    return cut_lineage(df)


def prepare_lookup(
    table: DataFrame,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    table_key: str = "key",
) -> DataFrame:
    """A current ``table`` (one row per ``table_key``) made ready for ``lookup_join``.

    The table is computed once (checkpointed) and measured; it is marked for
    broadcast to every task only when it has at most ``max_broadcast_rows``
    rows and ``max_broadcast_bytes`` estimated bytes, and is joined by a
    shuffle otherwise (where adaptive execution splits hot keys). Table
    columns other than the key are prefixed with ``table_``.
    """
    fixed = materialize(table)
    renamed = fixed.select(
        F.col(table_key).alias("_lookup"),
        *[F.col(c).alias(f"table_{c}") for c in fixed.columns if c != table_key],
    )
    return broadcast_if_small(renamed, max_broadcast_rows, max_bytes=max_broadcast_bytes)


def lookup_join(
    stream: DataFrame,
    table: DataFrame,
    lookup_key: Column,
    *,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    table_key: str = "key",
    prepared: DataFrame | None = None,
) -> DataFrame:
    """Inner-join ``stream`` to a current ``table`` (one row per ``table_key``) on ``lookup_key``.

    ``prepared`` is ``prepare_lookup(table)`` when already built (the table
    is then not read again). Table columns other than the key come back
    prefixed with ``table_``.
    """
    if prepared is None:
        prepared = prepare_lookup(
            table, max_broadcast_rows=max_broadcast_rows, max_broadcast_bytes=max_broadcast_bytes,
            table_key=table_key,
        )
    return stream.join(prepared, lookup_key == F.col("_lookup"), "inner").drop("_lookup")


def current_addresses(addresses: DataFrame) -> DataFrame:
    """The current (key, value) of every live key of an address changelog."""
    return latest_by_key(addresses.where(F.col("key").isNotNull())).select("key", "value")


def global_join(
    orders: DataFrame,
    addresses: DataFrame | None,
    *,
    key_selector: Column | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    topic: str = "order_join",
    prepared: DataFrame | None = None,
) -> DataFrame:
    """Enrich orders with their key's *current* address from the whole table.

    ``prepared`` is ``prepare_lookup(current_addresses(addresses))`` when it
    has been built already, e.g. by an earlier batch of a stream while the
    table did not change; ``addresses`` is then not read.
    """
    probe = orders.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    selector = key_selector if key_selector is not None else F.col("key")
    if prepared is None:
        prepared = prepare_lookup(current_addresses(addresses), max_broadcast_rows=max_broadcast_rows)
    joined = lookup_join(probe, None, selector, prepared=prepared)
    return joined.select(
        "key",
        send_to(F.col("value"), F.col("table_value")).alias("value"),
        F.lit(topic).alias("topic"),
        "timestamp",
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
    )
