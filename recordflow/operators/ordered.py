"""Ordered scans within groups that stay parallel when one group is huge.

A plain window ``partitionBy(group).orderBy(...)`` puts each group in one
task, so a key or partition holding a third of all rows becomes a third of
the job in a single task. These scans split every group further by a
*bucket* that rises with the order (a time slice, an offset range), run the
window inside ``(group, bucket)``, and carry what earlier or later buckets
contribute through a summary with one row per ``(group, bucket)``. The
summary is pre-aggregated map-side, its windows see at most one row per
bucket of a group, and it is joined back on the keys the big side is
already partitioned by, so the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.sizing import broadcast_if_small

_BUCKET = "_scan_bucket"


def time_bucket(ts: Column, width_micros: int) -> Column:
    """Bucket number of a timestamp for slices of ``width_micros``; rises with time."""
    return F.floor(F.unix_micros(ts) / F.lit(float(width_micros))).cast("bigint")


# Most slices one coarse time bucket may be cut into (bucket ids stay within a BIGINT).
MAX_SPLIT = 1 << 20
ADAPTIVE_BUCKET = "_time_slice"


def adaptive_time_slices(
    df: DataFrame,
    group: Sequence[str],
    ts: Column,
    *,
    coarse_micros: int,
    max_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a time-slice column (``ADAPTIVE_BUCKET``) that keeps slices of a group small.

    Rows are counted per (group, coarse time bucket) with a map-side
    pre-aggregate. A bucket holding more than ``max_rows`` rows is cut into
    2**k equal time slices, enough for ``max_rows`` each if its rows were
    spread evenly; other buckets stay whole. The table of cut buckets has at
    most (rows / max_rows) entries. Equal timestamps always share a slice,
    and slice ids rise with time within a group.

    Returns ``(df with the slice column, slices)``; ``slices`` has one row
    per (group, slice) that can hold rows of ``df``, derived from the counts
    without another pass over ``df``.
    """
    # Never NULL (a NULL time falls in bucket 0), so the optimizer adds no NULL
    # filter to one use of the counts and all uses share one computation.
    coarse = F.coalesce(F.floor(F.unix_micros(ts) / F.lit(float(coarse_micros))).cast("bigint"), F.lit(0).cast("bigint"))
    d = df.withColumn("_coarse", coarse)
    counts = d.groupBy(*group, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    cut = F.least(
        F.pow(F.lit(2.0), F.ceil(F.log2(F.col("_n") / F.lit(float(max_rows))))),
        F.lit(float(MAX_SPLIT)),
    ).cast("bigint")
    cuts = counts.where(F.col("_n") > max_rows).select(*group, "_coarse", cut.alias("_cut"))
    d = d.join(broadcast_if_small(cuts, materialize=True), [*group, "_coarse"], "left")
    within = F.unix_micros(ts) - F.col("_coarse") * F.lit(coarse_micros)
    fine = F.floor(within * F.coalesce(F.col("_cut"), F.lit(1)) / F.lit(float(coarse_micros))).cast("bigint")
    sliced = d.withColumn(ADAPTIVE_BUCKET, F.col("_coarse") * F.lit(MAX_SPLIT) + fine).drop("_coarse", "_cut")
    fines = F.when(F.col("_n") > max_rows, F.sequence(F.lit(0).cast("bigint"), cut - 1)).otherwise(
        F.array(F.lit(0).cast("bigint"))
    )
    slices = counts.select(*group, "_coarse", F.explode(fines).alias("_fine")).select(
        *group, (F.col("_coarse") * F.lit(MAX_SPLIT) + F.col("_fine")).alias(ADAPTIVE_BUCKET)
    )
    return sliced, slices


def with_adaptive_time_bucket(
    df: DataFrame,
    group: Sequence[str],
    ts: Column,
    *,
    coarse_micros: int,
    max_rows: int,
) -> DataFrame:
    """``df`` with the time-slice column of ``adaptive_time_slices``."""
    return adaptive_time_slices(df, group, ts, coarse_micros=coarse_micros, max_rows=max_rows)[0]


def number_bucket(n: Column, width: int) -> Column:
    """Bucket number of an integer (an offset, an id) for ranges of ``width``."""
    return F.floor(n / F.lit(float(width))).cast("bigint")


def bucketed_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    *,
    max_before: Mapping[str, Column] | None = None,
    rank: str | None = None,
    next_value: Mapping[str, Column] | None = None,
    group_max: Mapping[str, Column] | None = None,
    group_min: Mapping[str, Column] | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Add scan results to every row of ``df``.

    ``order`` must be a total order within a group, ascending, and
    ``bucket`` must never fall as the order rises.

    - ``max_before[name]``: greatest value of the expression over the rows of
      the group strictly before this one (NULL when none). With a struct led
      by the order columns this is "the latest earlier row".
    - ``rank``: 1-based position of the row within its group.
    - ``next_value[name]``: the expression on the next row of the group.
    - ``group_max[name]`` / ``group_min[name]``: over the whole group.

    With ``drop_repeats``, ``df`` may hold exact copies of a row (repeated
    deliveries, equal in the order columns); only the first of each is
    returned. Maxima and minima do not change with copies, so no separate
    de-duplication shuffle is needed; ``rank`` and ``next_value`` would, and
    cannot be combined with it.
    """
    if drop_repeats and (rank is not None or next_value):
        raise ValueError("drop_repeats works with max_before, group_max and group_min only")
    max_before = dict(max_before or {})
    next_value = dict(next_value or {})
    group_max = dict(group_max or {})
    group_min = dict(group_min or {})
    keys = list(group) + [_BUCKET]
    d = df.withColumn(_BUCKET, bucket)

    inner = Window.partitionBy(*keys).orderBy(*order)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])

    summary_aggs: list[Column] = []
    for i, (name, expr) in enumerate(max_before.items()):
        d = d.withColumn(f"_in_max{i}", F.max(expr).over(before))
        summary_aggs.append(F.max(expr).alias(f"_s_max{i}"))
    if drop_repeats:
        d = d.withColumn("_in_prev", F.lag(order_struct).over(inner))
    if rank is not None:
        d = d.withColumn("_in_rank", F.row_number().over(inner))
        summary_aggs.append(F.count(F.lit(1)).alias("_s_n"))
    for i, (name, expr) in enumerate(next_value.items()):
        d = d.withColumn(f"_in_next{i}", F.lead(expr).over(inner))
        summary_aggs.append(F.min_by(expr, order_struct).alias(f"_s_first{i}"))
    for i, (name, expr) in enumerate(group_max.items()):
        summary_aggs.append(F.max(expr).alias(f"_s_gmax{i}"))
    for i, (name, expr) in enumerate(group_min.items()):
        summary_aggs.append(F.min(expr).alias(f"_s_gmin{i}"))

    summary = df.withColumn(_BUCKET, bucket).groupBy(*keys).agg(*summary_aggs)
    across = Window.partitionBy(*group).orderBy(_BUCKET)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    carry_cols: list[Column] = [F.col(k) for k in keys]
    for i in range(len(max_before)):
        carry_cols.append(F.max(f"_s_max{i}").over(earlier).alias(f"_c_max{i}"))
    if rank is not None:
        carry_cols.append(F.coalesce(F.sum("_s_n").over(earlier), F.lit(0)).alias("_c_n"))
    for i in range(len(next_value)):
        carry_cols.append(F.lead(f"_s_first{i}").over(across).alias(f"_c_next{i}"))
    for i in range(len(group_max)):
        carry_cols.append(F.max(f"_s_gmax{i}").over(whole).alias(f"_c_gmax{i}"))
    for i in range(len(group_min)):
        carry_cols.append(F.min(f"_s_gmin{i}").over(whole).alias(f"_c_gmin{i}"))
    carry = summary.select(*carry_cols)

    if drop_repeats:
        d = d.where(~F.coalesce(F.col("_in_prev") == order_struct, F.lit(False)))
    out = d.join(carry, on=keys, how="left")
    for i, name in enumerate(max_before):
        out = out.withColumn(name, F.greatest(F.col(f"_in_max{i}"), F.col(f"_c_max{i}")))
    if rank is not None:
        out = out.withColumn(rank, (F.col("_in_rank") + F.col("_c_n")).cast("bigint"))
    for i, name in enumerate(next_value):
        out = out.withColumn(name, F.coalesce(F.col(f"_in_next{i}"), F.col(f"_c_next{i}")))
    for i, name in enumerate(group_max):
        out = out.withColumn(name, F.col(f"_c_gmax{i}"))
    for i, name in enumerate(group_min):
        out = out.withColumn(name, F.col(f"_c_gmin{i}"))
    internal = [
        c for c in out.columns if c.startswith(("_in_", "_c_", "_s_")) or c in (_BUCKET, ADAPTIVE_BUCKET)
    ]
    return out.drop(*internal)


def with_arrival(records: DataFrame, *, offset_bucket: int = 1_000_000) -> DataFrame:
    """Add ``arrival``: the greatest timestamp of a record's partition up to and including its own offset.

    Repeated deliveries are returned once each.
    """
    scanned = bucketed_scan(
        records,
        ["topic", "partition"],
        ["offset"],
        number_bucket(F.col("offset"), offset_bucket),
        max_before={"arrival": F.col("timestamp")},
        drop_repeats=True,
    )
    return scanned.withColumn("arrival", F.greatest("arrival", "timestamp"))
