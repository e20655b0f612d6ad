"""Broadcast only what has been measured to be small.

Two ways are used. A side read straight from a table (the topic catalog,
stored positions, file names) is counted first with ``broadcast_if_small``;
that count is cheap. A side that is itself an aggregate over the large logs
(partition ends, per-key flags, topic totals) is left unhinted: adaptive
query execution measures it once its shuffle is written and turns the join
into a broadcast only when it is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, without computing it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.config import cut_lineage

# Limits under which a lookup side is copied to every task: rows and estimated bytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``df``: string and binary lengths plus 8 bytes per other field."""
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            widths.append(F.lit(8))
    row_bytes = widths[0] if widths else F.lit(0)
    for w in widths[1:]:
        row_bytes = row_bytes + w
    figures = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes.cast("bigint")).alias("bytes")).first()
    return int(figures["rows"]), int(figures["bytes"] or 0)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    *,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    materialize: bool = False,
) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The side is measured first (one aggregation), so the hint is only given
    for a side whose size is known. With ``materialize`` the side is
    checkpointed into the shared checkpoint folder before measuring, so an
    expensive side is computed once for both the measurement and the join.
    A larger side is returned unhinted and joined by a shuffle, where
    adaptive execution still splits hot keys at run time.
    """
    if materialize:
        df = cut_lineage(df)
    rows, size = estimated_size(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df
