"""Export record values as UTF-8 text files, one line per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(
    df: DataFrame,
    path: str,
    *,
    value: str = "value",
    order: Sequence[str] = ("partition", "offset"),
    mode: str = "append",
) -> None:
    """Write each ``value`` followed by LF, in ``order``, as text files under ``path``.

    Rows are range-partitioned by ``order`` and sorted within each task, so
    the part files taken in name order hold the lines in ``order``, and a
    large partition is written by several tasks. Line breaks inside a value
    are written as they are. Values must not be NULL: filter them out first.
    """
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.col(value).cast("string").alias("value"))
        .write.mode(mode)
        .option("lineSep", "\n")
        .text(path)
    )
