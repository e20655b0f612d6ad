"""Starting streaming queries and keeping per-batch output."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.sinks.tables import completed_runs, folder_names

BATCH = "batch_id"
ATTEMPT = "attempt"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    path: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    mode: str = "append",
    trigger: Mapping[str, object] | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    rocksdb: bool = False,
) -> StreamingQuery:
    """Start ``df`` into a file sink at ``path`` or through ``foreach_batch``.

    ``trigger`` defaults to ``availableNow`` (process what is there, then
    stop); pass e.g. ``{"processingTime": "10 seconds"}`` to keep running.
    ``rocksdb`` keeps the state of this query in the RocksDB state store.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**dict(trigger or {"availableNow": True}))
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path).partitionBy(*partition_by)
    if not rocksdb:
        return writer.start()
    # A query takes the session's settings when it starts; other queries keep their own store.
    settings, before = df.sparkSession.conf, df.sparkSession.conf.get(STATE_STORE, None)
    settings.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        settings.unset(STATE_STORE) if before is None else settings.set(STATE_STORE, before)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def completed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The folder of the completed write of one batch under ``root``, or None."""
    path = batch_path(root, batch_id)
    runs = completed_runs(spark, path)
    return f"{path}/{min(runs)}" if runs else None


def new_attempt(root: str, batch_id: int) -> str:
    """A folder for one more attempt to write a batch."""
    return f"{batch_path(root, batch_id)}/{ATTEMPT}={uuid.uuid4().hex}"


def write_batch(df: DataFrame, root: str, batch_id: int, *, fmt: str = "parquet", **options: str) -> None:
    """Write one batch's rows under ``root`` exactly once.

    A streaming query replays a batch with the same id and input after a
    failure. When a write of the batch was completed, the retry writes
    nothing; otherwise it writes to a folder of its own, and readers pass over
    what the failed attempt left. Nothing is ever removed.
    """
    if completed_attempt(df.sparkSession, root, batch_id) is None:
        df.write.format(fmt).options(**options).save(new_attempt(root, batch_id))


def read_batches(
    spark: SparkSession, root: str, upto: int | None = None, *, after: int | None = None, schema: str | None = None
) -> DataFrame:
    """Rows of the completed batches under ``root`` (above ``after``, up to ``upto`` inclusive), with ``batch_id``.

    With ``schema`` the result is empty when there are none.
    """
    ids = [int(n.split("=", 1)[1]) for n in folder_names(spark, root) if n.startswith(f"{BATCH}=")]
    ids = [i for i in ids if (upto is None or i <= upto) and (after is None or i > after)]
    folders = [f for i in sorted(ids) if (f := completed_attempt(spark, root, i))]
    if not folders and schema:
        return spark.createDataFrame([], f"{schema}, {BATCH} int")
    return spark.read.option("basePath", root).parquet(*folders).drop(ATTEMPT)


def read_state(spark: SparkSession, root: str, upto: int | None = None, *, schema: str | None = None) -> DataFrame:
    """State kept as changes per batch, as ``read_batches`` gives it, but reading little of the past.

    The latest snapshot (``write_snapshot``) stands for all batches up to its own.
    """
    snapshot = latest_committed_batch(spark, f"{root}_snapshots", math.inf if upto is None else upto + 1)
    if snapshot is None:
        return read_batches(spark, root, upto, schema=schema)
    whole = read_batches(spark, f"{root}_snapshots", snapshot, after=snapshot - 1)
    columns = ", ".join(f"{name} {kind}" for name, kind in whole.drop(BATCH).dtypes)
    changes = read_batches(spark, root, upto, after=snapshot, schema=columns)
    return whole.unionByName(changes)


def write_snapshot(state: Callable[[], DataFrame], root: str, batch_id: int, every: int) -> None:
    """Store the whole state reached with a batch, if it is the turn of this one."""
    if batch_id and batch_id % every == 0:
        write_batch(state(), f"{root}_snapshots", batch_id)


def latest_committed_batch(spark: SparkSession, root: str, before: float) -> int | None:
    """The highest batch id below ``before`` whose write under ``root`` was completed."""
    ids = sorted(
        (int(name.split("=", 1)[1]) for name in folder_names(spark, root) if name.startswith(f"{BATCH}=")),
        reverse=True,
    )
    return next((i for i in ids if i < before and completed_attempt(spark, root, i)), None)
