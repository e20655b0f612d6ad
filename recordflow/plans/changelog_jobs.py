"""Jobs over the address changelogs: current table, compaction, history, as-of state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import work_dir
from recordflow.operators import changelog
from recordflow.plans.common import DEFAULT_INSTANT
from recordflow.sinks.tables import replace_table
from recordflow.sources.records import read_records, table_path, timestamp_literal


def _addresses(spark: SparkSession, base: str) -> DataFrame:
    return read_records(spark, table_path(base, "address_log"))


def latest_address_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Current address of every customer in each address topic, deleted keys left out."""
    return changelog.latest_by_key(_addresses(spark, base))


def compact_changelog(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Compact the address topics as log compaction would, and store the result.

    The compaction becomes the current version of the table at ``target``,
    replacing the previous one (which stays on storage until expired).
    """
    target = target or work_dir(spark, "compacted_address_log")
    return spark.read.parquet(replace_table(changelog.compact(_addresses(spark, base)), target))


def address_history(spark: SparkSession, base: str) -> DataFrame:
    """Version history per customer address with valid_from / valid_to."""
    return changelog.history(_addresses(spark, base))


def address_table_as_of(
    spark: SparkSession, base: str, instant: str = DEFAULT_INSTANT, topic: str = "address"
) -> DataFrame:
    """The address table of ``topic`` as it stood at ``instant``."""
    rows = _addresses(spark, base).where(F.col("topic") == topic)
    return changelog.table_as_of(rows, timestamp_literal(instant)).select(
        "key", "value", "timestamp", "offset"
    )


# DuckDB queries stating each job's expected result, over views named after the tables.
_LATEST_ROW_CTE = """
r AS (SELECT DISTINCT * FROM address_log WHERE key IS NOT NULL),
spread AS (SELECT topic, key, min("partition") AS lo, max("partition") AS hi FROM r GROUP BY topic, key),
ranked AS (
  SELECT r.*, row_number() OVER (
    PARTITION BY r.topic, r.key
    ORDER BY CASE WHEN s.lo = s.hi THEN r."offset" END DESC NULLS LAST,
             r."timestamp" DESC, r."partition" DESC, r."offset" DESC) AS rn
  FROM r JOIN spread s ON r.topic = s.topic AND r.key = s.key)
"""

LATEST_ADDRESS_BY_KEY_SQL = f"""
WITH {_LATEST_ROW_CTE}
SELECT topic, key, value, "timestamp", CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset"
FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

COMPACT_CHANGELOG_SQL = f"""
WITH {_LATEST_ROW_CTE}
SELECT key, value, topic, CAST("partition" AS INTEGER) AS "partition",
       CAST("offset" AS BIGINT) AS "offset", "timestamp"
FROM ranked WHERE rn = 1
"""

ADDRESS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM address_log WHERE key IS NOT NULL),
spread AS (SELECT topic, key, min("partition") AS lo, max("partition") AS hi FROM r GROUP BY topic, key),
o AS (
  SELECT r.*, row_number() OVER w AS version, lead(r."timestamp") OVER w AS valid_to
  FROM r JOIN spread s ON r.topic = s.topic AND r.key = s.key
  WINDOW w AS (PARTITION BY r.topic, r.key
               ORDER BY CASE WHEN s.lo = s.hi THEN r."offset" END,
                        r."timestamp", r."partition", r."offset"))
SELECT topic, key, CAST(version AS INTEGER) AS version, value, "timestamp" AS valid_from,
       valid_to, CAST("offset" AS BIGINT) AS "offset"
FROM o
"""

ADDRESS_TABLE_AS_OF_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM address_log
  WHERE key IS NOT NULL AND topic = 'address'
    AND "timestamp" <= TIMESTAMPTZ '2026-03-16 00:00:00+00'),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY key
    ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM r)
SELECT key, value, "timestamp", CAST("offset" AS BIGINT) AS "offset"
FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""
