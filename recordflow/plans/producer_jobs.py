"""Producer jobs: send queued outbox requests to their topics, and re-route a topic.

A send job appends each pending request as a record (with its request_id)
under ``target``, at the partition chosen by the router and the next free
offset, and returns a receipt per request. Requests already appended under
``target`` are skipped, so a re-run after a stop appends no request twice;
their receipts are returned as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.config import cut_lineage, work_dir
from recordflow.functions.hashing import partition_for_key
from recordflow.operators import routing
from recordflow.operators.ordered import ADAPTIVE_BUCKET, bucketed_scan, with_adaptive_time_bucket, with_arrival
from recordflow.operators.progress import carried_positions, end_offsets
from recordflow.operators.records import to_records
from recordflow.operators.sizing import broadcast_if_small
from recordflow.plans.common import topic_records
from recordflow.schema import POSITION, RECORD_COLUMNS, RECORD_SCHEMA
from recordflow.sinks.records import write_records
from recordflow.sinks.tables import read_if_present, read_runs, replace_table
from recordflow.sources.records import read_catalog, read_commits, read_outbox, read_records, table_path

SENT_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("request_id", T.LongType(), True)])
REJECT_SCHEMA = "request_id long, topic string, error string"


def _pending(spark: SparkSession, base: str, target: str) -> tuple[DataFrame, DataFrame | None]:
    outbox = read_outbox(spark, base)
    sent = read_if_present(spark, os.path.join(target, "records"), SENT_SCHEMA)
    if sent is not None:
        outbox = outbox.join(sent.select("request_id"), "request_id", "left_anti")
    rejected = read_if_present(spark, os.path.join(target, "rejects"), REJECT_SCHEMA)
    if rejected is not None:
        outbox = outbox.join(rejected.select("request_id"), "request_id", "left_anti")
    return outbox, sent


def _ends(spark: SparkSession, base: str, sent: DataFrame | None) -> DataFrame:
    log = topic_records(spark, base, "topic_log", columns=[])
    if sent is not None:
        log = log.unionByName(sent.select("topic", "partition", "offset"))
    return end_offsets(log)


def _append(accepted: DataFrame, target: str) -> None:
    records = accepted.withColumn("timestamp", F.col("created_at"))
    write_records(records, os.path.join(target, "records"), extra=["request_id"])


def producer_send_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Send every outbox request with default key routing; receipts with partition and offset."""
    target = target or work_dir(spark, "producer_send")
    pending, sent = _pending(spark, base, target)
    routed = routing.with_partition_count(pending, read_catalog(spark, base))
    routed = routed.withColumn(
        "partition",
        routing.route_default(routed, F.col("partition_count"), F.col("request_id")),
    ).drop("partition_count")
    _append(routing.assign_offsets(routed, _ends(spark, base, sent), "request_id"), target)
    receipts = spark.read.schema(SENT_SCHEMA).parquet(os.path.join(target, "records"))
    return receipts.select("request_id", "topic", "key", "value", "partition", "offset")


def producer_pinned_send_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Send outbox requests with the pinned router: keyless requests are rejected.

    Accepted requests are appended like ``producer_send_job``; rejected ones
    are written nowhere but the rejects table. The counts of accepted and
    rejected requests are stored under ``target``/counts.
    """
    target = target or work_dir(spark, "producer_pinned_send")
    pending, sent = _pending(spark, base, target)
    routed = routing.with_partition_count(pending, read_catalog(spark, base))
    partition, error = routing.route_pinned(F.col("partition_count"))
    routed = routed.withColumn("partition", partition).withColumn("error", error).drop("partition_count")
    routed = cut_lineage(routed)
    counts = Observation("sends")
    observed = routed.observe(
        counts,
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("rejected"),
    )
    observed.where(F.col("error").isNotNull()).select("request_id", "topic", "error").write.mode(
        "append"
    ).parquet(os.path.join(target, "rejects"))
    accepted = routed.where(F.col("error").isNull()).drop("error")
    _append(routing.assign_offsets(accepted, _ends(spark, base, sent), "request_id"), target)
    figures = counts.get
    if any(figures.values()):
        spark.createDataFrame(
            [(int(figures["accepted"]), int(figures["rejected"]))], "accepted long, rejected long"
        ).write.mode("append").parquet(os.path.join(target, "counts"))
    receipts = spark.read.schema(SENT_SCHEMA).parquet(os.path.join(target, "records")).select(
        "request_id", "topic", "partition", "offset", F.lit(None).cast("string").alias("error")
    )
    rejects = spark.read.parquet(os.path.join(target, "rejects")).select(
        "request_id", "topic", F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), "error",
    )
    return receipts.unionByName(rejects).dropDuplicates(["request_id"])


def delivery_outcomes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """A receipt or an error for every outbox request, in one table, with the counts of its topic.

    Requests are routed by the pinned router. Those without a key or to a topic
    that the catalog does not name fail and use no offset.
    """
    target = target or work_dir(spark, "delivery_outcomes")
    requests = read_outbox(spark, base).select("request_id", "topic", "key")
    routed = routing.with_partition_count(requests, read_catalog(spark, base))
    partition, error = routing.route_pinned(F.col("partition_count"))
    unknown = F.when(F.col("partition_count").isNull(), F.lit(routing.UNKNOWN_TOPIC))
    routed = cut_lineage(
        routed.select("request_id", "topic", partition.alias("partition"), F.coalesce(error, unknown).alias("error"))
    )
    failed = F.col("error").isNotNull()
    sent = routing.assign_offsets(routed.where(~failed), _ends(spark, base, None), "request_id")
    errors = routed.where(failed).withColumns(
        {"partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("bigint")}
    )
    counts = routed.groupBy("topic").agg(
        F.count_if(~failed).alias("topic_sent"), F.count_if(failed).alias("topic_failed")
    )
    outcomes = sent.unionByName(errors).join(broadcast_if_small(counts, materialize=True), "topic")
    columns = ["request_id", "topic", "partition", "offset", "error", "topic_sent", "topic_failed"]
    return spark.read.parquet(replace_table(outcomes.select(*columns), target))


def publish_orders_job(spark: SparkSession, base: str, target: str | None = None, topic: str = "order") -> DataFrame:
    """Publish the business table ``orders`` as records of ``topic``, keyed by customer, with a receipt for each.

    The value is the whole row as JSON. Orders without a customer are dealt by
    their own key. Each run writes to a folder of its own under ``target``/records,
    which counts once it is complete: a receipt is a row of it, and later runs
    publish only orders that have none.
    """
    target = target or work_dir(spark, "publish_orders")
    orders = spark.read.parquet(table_path(base, "orders"))
    sent = read_runs(spark, os.path.join(target, "records"))
    log = topic_records(spark, base, "order_log", topic, columns=[])
    if sent is not None:
        orders = orders.join(sent.select("o_orderkey"), "o_orderkey", "left_anti")
        log = log.unionByName(sent.select(*POSITION))
    customer = F.col("o_custkey").cast("string")
    key = F.concat(F.lit("cust-"), F.lpad(customer, F.greatest(F.lit(10), F.length(customer)), F.lit("0")))
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    value = F.to_json(F.struct(*orders.columns), {"timestampFormat": f"{exact}XXX", "timestampNTZFormat": exact})
    made = to_records(orders, topic, value, key, keep=["o_orderkey"]).drop("partition", "offset")
    routed = routing.with_partition_count(made, read_catalog(spark, base))
    by_order = F.pmod("o_orderkey", F.col("partition_count"))
    partition = F.coalesce(partition_for_key(F.col("key"), F.col("partition_count")), by_order)
    routed = routed.withColumn("partition", partition.cast("int")).drop("partition_count")
    numbered = routing.assign_offsets(routed, end_offsets(log), "o_orderkey")
    run = work_dir(spark, "run").rsplit("/", 1)[-1]
    numbered.select(*RECORD_COLUMNS, "o_orderkey").write.parquet(os.path.join(target, "records", run))
    receipts = read_runs(spark, os.path.join(target, "records"))
    return receipts.select("o_orderkey", "topic", "key", "value", "partition", "offset")


def stream_log_repartition_job(
    spark: SparkSession, base: str, target: str | None = None, topic: str = "stream_log", partition_count: int = 12
) -> DataFrame:
    """Move ``topic`` to ``partition_count`` partitions and carry every group's position over.

    Keyless records go to their old partition modulo the new count. In each
    new partition records keep the order of their arrival. The positions are
    derived from the written records and stored after them.
    """
    target = target or work_dir(spark, "repartitioned")
    arrived = with_arrival(read_records(spark, table_path(base, "topic_log"), topics=[topic]))
    new = F.coalesce(
        partition_for_key(F.col("key"), partition_count), F.pmod(F.col("partition"), F.lit(partition_count))
    )
    routed = cut_lineage(arrived.withColumn("new_partition", new.cast("int")))
    sliced = with_adaptive_time_bucket(
        routed, ["new_partition"], F.col("arrival"), coarse_micros=3_600_000_000, max_rows=2_000_000
    )
    numbered = bucketed_scan(
        sliced, ["new_partition"], ["arrival", "partition", "offset"], F.col(ADAPTIVE_BUCKET), rank="_rank"
    )
    moved = numbered.select(
        "key", "value", "topic", F.col("new_partition").alias("partition"), (F.col("_rank") - 1).alias("offset"),
        "timestamp", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
    )
    written = spark.read.parquet(replace_table(moved, f"{target}/records", ["partition"]))
    commits = read_commits(spark, base).where(F.col("topic") == topic)
    positions = carried_positions(commits, written, partition_count)
    return spark.read.parquet(replace_table(positions, f"{target}/positions"))


def route_records_to_partitions(
    spark: SparkSession, base: str, topic: str = "stream_log", partition_count: int = 12
) -> DataFrame:
    """The partition every record of ``topic`` gets under a new partition count."""
    recs = topic_records(spark, base, "topic_log", topic, columns=["key"])
    return recs.select(
        "partition",
        "offset",
        "key",
        routing.route_default(recs, partition_count).alias("new_partition"),
    )

