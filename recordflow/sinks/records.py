"""Append records to a topic folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recordflow.schema import RECORD_COLUMNS


def write_records(df: DataFrame, path: str, *, extra: Sequence[str] = ()) -> None:
    """Append records under ``path``, one folder per topic and partition.

    Reading a partition back then touches only its folder. ``extra`` columns
    (such as a request id) are written along with the record columns.
    """
    (
        df.select(*RECORD_COLUMNS, *extra)
        .write.mode("append")
        .partitionBy("topic", "partition")
        .parquet(path)
    )
