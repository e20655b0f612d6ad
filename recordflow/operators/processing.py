"""Run user code over records.

- ``process_records``: a record processor (set up once per task, called per
  record, may forward any number of (key, value) pairs, closed at the end).
- ``map_values``: a function of the value alone, applied in parallel in no
  set order, batched through Arrow.
- ``process_ordered``: a function that must see each partition's records in
  rising offset order, one task per partition.
- ``process_runs``: the same for a function that needs no memory beyond what its
  rows carry, so a large partition is shared by many tasks.

Python only runs here because the user code is Python; everything around it
(filters, projections, repartitioning, sorting) stays in the JVM. Select
only the columns the code needs before calling these, since Spark cannot see
through them to prune columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class RecordProcessor:
    """Base class of user record processors.

    ``setup`` runs once per task before any record, ``process`` once per
    record and returns the (key, value) pairs to forward, ``close`` once at
    the end and may forward pairs of its own.
    """

    def setup(self) -> None:
        pass

    def process(self, key: str | None, value: str | None) -> Iterable[tuple[str | None, str | None]]:
        return ()

    def close(self) -> Iterable[tuple[str | None, str | None]]:
        return ()


def process_records(
    df: DataFrame,
    processor: Callable[[], RecordProcessor],
    *,
    carry: Iterable[str] = ("topic", "partition", "offset", "timestamp"),
) -> DataFrame:
    """Forwarded (key, value) pairs of a user processor, with the input record's ``carry`` columns.

    Works on batch and streaming DataFrames. Pairs forwarded from ``close``
    carry NULL in the ``carry`` columns.
    """
    carry = [c for c in carry if c in df.columns]
    fields = {f.name: f for f in df.schema.fields}
    out_schema = T.StructType(
        [T.StructField("key", T.StringType(), True), T.StructField("value", T.StringType(), True)]
        + [T.StructField(c, fields[c].dataType, True) for c in carry]
    )
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        worker = processor()
        worker.setup()
        for batch in batches:
            out: list[tuple] = []
            keys = batch["key"].tolist()
            values = batch["value"].tolist()
            extra = [batch[c].tolist() for c in carry]
            for i, (k, v) in enumerate(zip(keys, values)):
                for fk, fv in worker.process(None if pd.isna(k) else k, None if pd.isna(v) else v):
                    out.append((fk, fv, *[e[i] for e in extra]))
            if out:
                yield pd.DataFrame(out, columns=names)
        tail = [(fk, fv, *[None] * len(carry)) for fk, fv in worker.close()]
        if tail:
            yield pd.DataFrame(tail, columns=names)

    return df.select("key", "value", *carry).mapInPandas(run, out_schema)


def map_values(
    df: DataFrame, action: Callable[[str | None], str | None], *, parallelism: int | None = None,
    column: str = "value",
) -> DataFrame:
    """Apply ``action`` to every value in parallel; other columns pass through."""

    @F.pandas_udf(T.StringType())
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: action(None if pd.isna(v) else v))

    if parallelism:
        df = df.repartition(parallelism)
    return df.withColumn(column, apply(F.col(column)))


def try_values(df: DataFrame, action: Callable[[str | None], object], *, column: str = "value") -> DataFrame:
    """Hand every value to ``action`` in parallel; ``error`` says how it failed, NULL if it did not."""

    def attempt(value: str | None) -> str | None:
        try:
            action(value)
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    @F.pandas_udf(T.StringType())
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([attempt(None if pd.isna(v) else v) for v in values], dtype=object)

    # The action may have effects, so it must not be planned twice.
    return df.withColumn("error", apply.asNondeterministic()(F.col(column)))


def process_ordered(
    df: DataFrame,
    worker: Callable[[str, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: T.StructType | str,
    *,
    workers: int = 3,
    worker_name: str = "consumer-thread-{}",
) -> DataFrame:
    """Give each (topic, partition) to one of ``workers`` named workers, in offset order.

    ``worker(name, batches)`` receives its records as pandas batches sorted
    by (topic, partition, offset) and yields output rows. A partition is
    read by exactly one worker, so a very large partition is one task: that
    is the price of strict per-partition order.
    """
    slot = F.pmod(F.xxhash64("topic", "partition"), F.lit(workers)).cast("int")
    arranged = (
        df.withColumn("_worker", slot)
        .repartition(workers, "_worker")
        .sortWithinPartitions("_worker", "topic", "partition", "offset")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (
            (int(w), piece.drop(columns=["_worker"]))
            for batch in batches
            for w, piece in batch.groupby("_worker", sort=True)
        )
        for wid, group in itertools.groupby(pieces, key=lambda item: item[0]):
            yield from worker(worker_name.format(wid), (piece for _, piece in group))

    return arranged.mapInPandas(run, schema)


def process_runs(
    df: DataFrame,
    worker: Callable[[str, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: T.StructType | str,
    *,
    workers: int = 3,
    worker_name: str = "consumer-thread-{}",
) -> DataFrame:
    """Share the partitions among named workers, which get their records in runs of rising offsets.

    A run holds records of one (topic, partition) that lie in one Spark
    partition of ``df``. ``worker(name, batches)`` is called once for each run, as
    often as a large partition is split; what it must know of the records
    before a run has to come with the rows, such as a previous offset.
    """
    place = ["topic", "partition"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            changed = np.zeros(max(batch.num_rows - 1, 0), bool)
            for column in map(batch.column, place):
                changed |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                if end > begin:
                    yield tuple(batch.column(c)[begin].as_py() for c in place), batch.slice(begin, end - begin)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, partition), group in itertools.groupby(pieces(batches), key=lambda item: item[0]):
            yield from worker(worker_name.format((partition or 0) % workers), (piece for _, piece in group))

    return df.sortWithinPartitions(*place, "offset").mapInArrow(run, schema)
