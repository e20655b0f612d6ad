"""Documents with equal text, found by merging sorted runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import stored

# White space that does not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_KEY = ["text_sha256", "_bytes", "_check"]


def _best() -> Column:
    """Orders the rows of a group: most code points first, then the smallest identifier.

    A null identifier comes after all others; the row number decides between
    rows that repeat an identifier.
    """
    return F.struct(-F.col("_chars"), F.col("_id").isNull(), F.col("_id"), F.col("_row"))


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, runs: int = 256, fan_in: int = 16
) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they are identical without white space; a null text
    is an empty one. Returns a row per row of ``docs``, repeated rows too:
    the identifier, ``keep_id`` (the identifier of the row that stays: the one
    with the longest original text, then the smallest identifier),
    ``group_size``, ``kept`` (true for exactly one row of a group) and
    ``text_sha256`` of the text without white space.

    The rows are dealt into ``runs`` runs. Each run is sorted by digest and
    reduced to one row per digest; then, in rounds, ``fan_in`` runs at a time
    are merged, and every merge keeps the best row and adds the counts. A
    digest shared by a third of all rows so reaches any task as at most
    ``fan_in`` rows per task that sends. Rows merge only if the byte length
    and a second, independent hash agree with the digest.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    digests = stored(
        docs.select(
            F.col(id_column).alias("_id"),
            F.sha2(bare, 256).alias("text_sha256"),
            F.octet_length(bare).alias("_bytes"),
            F.xxhash64(bare).alias("_check"),
            F.length(text).alias("_chars"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "text-digests",
    )
    merged = digests.select(
        F.pmod(F.xxhash64("_row"), F.lit(runs)).alias("_run"), *_KEY, _best().alias("_best"), F.lit(1).cast("long").alias("_n")
    )
    while True:
        merged = merged.groupBy("_run", *_KEY).agg(F.min("_best").alias("_best"), F.sum("_n").alias("_n"))
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        merged = merged.withColumn("_run", F.floor(F.col("_run") / fan_in))
    groups = stored(merged.select(*_KEY, "_best", F.col("_n").alias("group_size")), "text-groups")
    return digests.join(groups, _KEY).select(
        F.col("_id").alias(id_column),
        F.col("_best._id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"),
        "text_sha256",
    )
