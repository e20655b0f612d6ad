"""Order enrichment jobs: orders joined to the address changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.config import work_dir
from recordflow.operators import joins
from recordflow.sinks.tables import replace_table
from recordflow.plans.common import topic_records
from recordflow.sources.records import read_records, table_path


def orders(spark: SparkSession, base: str) -> DataFrame:
    """Order records, one row per position."""
    return topic_records(spark, base, "order_log")


def addresses(spark: SparkSession, base: str, topic: str = "address") -> DataFrame:
    """Address changelog records of ``topic``, one row per position."""
    return topic_records(spark, base, "address_log", topic)


def order_rows(spark: SparkSession, base: str) -> DataFrame:
    """Order rows as delivered; the as-of join drops repeated deliveries in its own scan."""
    return read_records(spark, table_path(base, "order_log"))


def address_rows(spark: SparkSession, base: str, topic: str = "address") -> DataFrame:
    """Address changelog rows of ``topic`` as delivered (a repeat changes no as-of match)."""
    return read_records(spark, table_path(base, "address_log"), topics=[topic])


def order_join_table(spark: SparkSession, base: str) -> DataFrame:
    """Each order with the address its customer had at the order's time (batch)."""
    return joins.table_join(order_rows(spark, base), address_rows(spark, base, "address"))


def order_join_global(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its customer's current address_v2 value (batch)."""
    return joins.global_join(orders(spark, base), addresses(spark, base, "address_v2"))


def order_join_unmatched(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Orders the as-of join drops, with the reason, written to a quarantine table."""
    target = target or work_dir(spark, "unmatched_orders")
    unmatched = joins.table_join_unmatched(order_rows(spark, base), address_rows(spark, base, "address"))
    return spark.read.parquet(replace_table(unmatched, target))


def order_join_corrections_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Orders written with an outdated address, with both texts, as a table for the readers of order_join."""
    target = target or work_dir(spark, "order_join_corrections")
    found = joins.late_address_corrections(order_rows(spark, base), address_rows(spark, base, "address"))
    return spark.read.parquet(replace_table(found, target))


def asof_vs_current_diff(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose address at order time differs from the current one."""
    return joins.asof_vs_current(order_rows(spark, base), address_rows(spark, base, "address"))


# DuckDB queries stating each job's expected result, over views named after the tables.
_ORDER_ASOF_CTE = """
o AS (SELECT DISTINCT * FROM order_log),
a AS (SELECT DISTINCT * FROM address_log WHERE topic = 'address' AND key IS NOT NULL),
m AS (
  SELECT o.key, o.value AS order_value, o."timestamp", o."partition" AS op, o."offset" AS oo,
         a.value AS address_value, a."offset" AS ao,
         row_number() OVER (PARTITION BY o.topic, o."partition", o."offset"
                            ORDER BY a."timestamp" DESC, a."partition" DESC, a."offset" DESC) AS rn
  FROM o LEFT JOIN a ON o.key = a.key AND a."timestamp" <= o."timestamp"
  WHERE o.key IS NOT NULL AND o.value IS NOT NULL),
as_of AS (SELECT * FROM m WHERE rn = 1)
"""

ORDER_JOIN_TABLE_SQL = f"""
WITH {_ORDER_ASOF_CTE}
SELECT key, order_value || ' send to ' || address_value AS value, 'order_join' AS topic,
       "timestamp", CAST(op AS INTEGER) AS order_partition, CAST(oo AS BIGINT) AS order_offset
FROM as_of WHERE address_value IS NOT NULL
"""

ORDER_JOIN_UNMATCHED_SQL = f"""
WITH {_ORDER_ASOF_CTE},
known AS (SELECT DISTINCT key FROM a)
SELECT CAST("partition" AS INTEGER) AS order_partition, CAST("offset" AS BIGINT) AS order_offset,
       key, CASE WHEN key IS NULL THEN 'null_key' ELSE 'null_value' END AS reason
FROM o WHERE key IS NULL OR value IS NULL
UNION ALL
SELECT CAST(op AS INTEGER), CAST(oo AS BIGINT), as_of.key,
       CASE WHEN known.key IS NULL THEN 'unknown_key'
            WHEN ao IS NULL THEN 'no_address_yet'
            ELSE 'address_deleted' END
FROM as_of LEFT JOIN known ON as_of.key = known.key
WHERE address_value IS NULL
"""

ORDER_JOIN_CORRECTIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL),
a AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS arrival
      FROM (SELECT DISTINCT * FROM address_log WHERE topic = 'address')),
m AS (
  SELECT o.key, o.value, o."timestamp", o."partition" AS op, o."offset" AS oo,
         arg_max(struct_pack(v := a.value), (a."timestamp", a."partition", a."offset")) AS best,
         arg_max(struct_pack(v := a.value), (a."timestamp", a."partition", a."offset"))
           FILTER (a.arrival <= o."timestamp") AS seen
  FROM o JOIN a ON o.key = a.key AND a."timestamp" <= o."timestamp" GROUP BY ALL)
SELECT key, value || ' send to ' || seen.v AS written_value, value || ' send to ' || best.v AS value,
       "timestamp", CAST(op AS INTEGER) AS order_partition, CAST(oo AS BIGINT) AS order_offset
FROM m WHERE seen.v IS DISTINCT FROM best.v
"""

_CURRENT_CTE = """
spread AS (SELECT key, min("partition") AS lo, max("partition") AS hi FROM a GROUP BY key),
cur AS (
  SELECT a.key, a.value, row_number() OVER (
    PARTITION BY a.key
    ORDER BY CASE WHEN s.lo = s.hi THEN a."offset" END DESC NULLS LAST,
             a."timestamp" DESC, a."partition" DESC, a."offset" DESC) AS rn
  FROM a JOIN spread s ON a.key = s.key)
"""

ASOF_VS_CURRENT_DIFF_SQL = f"""
WITH {_ORDER_ASOF_CTE}, {_CURRENT_CTE}
SELECT CAST(op AS INTEGER) AS order_partition, CAST(oo AS BIGINT) AS order_offset, as_of.key,
       address_value AS asof_address, cur.value AS current_address
FROM as_of LEFT JOIN cur ON as_of.key = cur.key AND cur.rn = 1
WHERE address_value IS DISTINCT FROM cur.value
"""

ORDER_JOIN_GLOBAL_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL),
a AS (SELECT DISTINCT * FROM address_log WHERE topic = 'address_v2' AND key IS NOT NULL),
spread AS (SELECT key, min("partition") AS lo, max("partition") AS hi FROM a GROUP BY key),
cur AS (
  SELECT a.key, a.value, row_number() OVER (
    PARTITION BY a.key
    ORDER BY CASE WHEN s.lo = s.hi THEN a."offset" END DESC NULLS LAST,
             a."timestamp" DESC, a."partition" DESC, a."offset" DESC) AS rn
  FROM a JOIN spread s ON a.key = s.key)
SELECT o.key, o.value || ' send to ' || cur.value AS value, 'order_join' AS topic, o."timestamp",
       CAST(o."partition" AS INTEGER) AS order_partition, CAST(o."offset" AS BIGINT) AS order_offset
FROM o JOIN cur ON o.key = cur.key AND cur.rn = 1 AND cur.value IS NOT NULL
"""
