"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import stored
from recordflow.operators.sizing import broadcast_if_small

# Expected copies are held in units of 2**-20, so that prefix sums are exact.
_BITS = 20


def word_count(text: Column | str) -> Column:
    """Words of a text, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``target`` to a table of one row per source with its ``source_size``.

    The weights go round over the sources in code point order, null last. The
    targets share the sum of all sizes by weight. A source that would get more
    than ``most`` times its size gets exactly that, and the rest is shared by
    weight among the others. Since the sources capped are those with the
    smallest size per weight, one pass in that order finds them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(place, F.lit(len(weights))).cast("int")]
    cap = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # What a unit of weight gets if exactly the sources before this one are capped.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(onward)
    leveled = sizes.withColumn("_weight", weight).withColumn("_cap", cap).withColumn("_level", level)
    # Capping a source raises the level if the source would get more than its cap, else lowers it.
    target = F.least(F.col("_cap"), F.max("_level").over(everything) * F.col("_weight"))
    return leveled.withColumn("target", target).drop("_weight", "_cap", "_level")


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    *,
    weights: Sequence[float] = (1.0, 2.0, 3.0),
    most: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document, so that each source comes near its target.

    Returns the rows of ``docs`` in a struct column ``doc``, whatever their
    columns are called, with ``size``, ``source_size``, ``target`` and
    ``copies`` (0 to ``most``). Null sources form a source of their own.

    Within a source every document is expected ``target / source_size``
    times. These expectations are summed up in order of size, one random
    offset is added, and a document is taken once per integer that its part
    of the sum crosses. The order makes neighbours alike in size, so the
    words taken differ from the target by about one long document.

    All rows are sorted once by range, so a source with a third of them is
    spread over many tasks; each row's place in its source then follows from
    the row counts of the (task, source) pairs. The order ends with a hash of
    the identifier and the identifier itself: reruns agree.
    """
    order = [F.col("source").asc_nulls_last(), "size", F.xxhash64("id"), "id"]
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_column).alias("source"),
        F.col(id_column).alias("id"),
        size.cast("long").alias("size"),
    )
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(
        ordered.withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", 33))
        .withColumn("_at", F.col("_row").bitwiseAND((1 << 33) - 1))
        .drop("_row", "id"),
        "mix-order",
    )
    pieces = placed.groupBy("source", "_part").agg(
        F.count("*").alias("_n"), F.min("_at").alias("_first"), F.sum("size").alias("_words")
    )
    pieces = stored(pieces, "mix-pieces")
    sizes = pieces.groupBy("source").agg(F.sum("_words").alias("source_size"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        source_targets(sizes, weights, most)
        .withColumn("_step", F.floor(share * (1 << _BITS)).cast("long"))
        .withColumn("_offset", F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << _BITS)))
    )
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
    pieces = pieces.withColumnRenamed("source", "_source").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))
    ).drop("source", "_n", "_first", "_words").withColumnRenamed("_part", "_piece")
    place = F.col("_at") + F.col("_before")
    crossed = [F.shiftright((place + i) * F.col("_step") + F.col("_offset"), _BITS) for i in (0, 1)]
    return placed.join(
        broadcast_if_small(stored(pieces, "mix-targets")),
        (F.col("_part") == F.col("_piece")) & F.col("source").eqNullSafe(F.col("_source")),
    ).select("doc", "size", "source_size", "target", (crossed[1] - crossed[0]).alias("copies"))
