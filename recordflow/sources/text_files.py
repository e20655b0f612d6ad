"""Read text files from storage as file snapshots or as numbered lines.

- ``read_file_snapshots`` reads whole files (``binaryFile``) into the
  snapshot layout (filename, read_at, content) that the line jobs take, so
  files on disk go through exactly the same line rules as stored snapshots.
- ``read_text_lines`` reads large files in parallel splits with Spark's text
  reader and numbers lines across splits without a window over the lines:
  each split's first row id and line count are aggregated (one row per
  split), turned into running totals per file, and joined back; that table
  is small, so adaptive execution broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def read_file_snapshots(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Whole files under ``path`` as (filename, read_at, content); read_at is the file's modification time."""
    files = spark.read.format("binaryFile").options(**options).load(path)
    return files.select(
        F.col("path").alias("filename"),
        F.col("modificationTime").alias("read_at"),
        F.col("content"),
    )


def read_text_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Lines of the text files under ``path``: filename, position (from 1), value, valid.

    Lines end at LF, CR or CRLF; a leading byte-order mark is skipped by the
    reader. ``valid`` is false for a line that is not valid UTF-8. Splits of
    one file are numbered in file order, so numbering never restarts inside
    a file however it is split.
    """
    raw = spark.read.options(**options).text(path).select(
        F.col("_metadata.file_path").alias("filename"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value"),
    )
    splits = raw.groupBy("filename", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("filename").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = raw.join(splits, ["filename", "_block"])
    return numbered.select(
        "filename",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("position"),
        "value",
        F.is_valid_utf8(F.col("value")).alias("valid"),
    )
