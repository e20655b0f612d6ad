"""Intermediate tables that several steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from recordflow.config import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder, and read back.

    Later steps read the files, so nothing before them runs again, also not
    when an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, column: str) -> DataFrame:
    """``df`` stored in buckets of ``column``: joins and groupings on it read the rows where they are.

    There are as many buckets as the session has shuffle partitions. Spark
    knows buckets by the table's entry in the catalog only, which is needed
    until the table has been opened.
    """
    spark, table = df.sparkSession, f"recordflow_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = df.write.format("parquet").option("compression", "zstd").option("path", work_dir(spark, name))
    written.bucketBy(parts, column).saveAsTable(table)
    found = spark.table(table)
    # The files lie in a folder of their own and stay.
    spark.sql(f"DROP TABLE {table}")
    return found
