"""Convert between Spark's Kafka source/sink rows and the record schema.

Spark's Kafka source yields key and value as bytes with topic, partition,
offset and timestamp; these helpers decode them as UTF-8 (invalid bytes
become U+FFFD, as the string deserializer does), and shape records back into
the rows the Kafka sink writes. Only ``read_topics``, ``read_topic_stream`` and
``write_topics`` need Spark's Kafka connector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import utf8_text
from recordflow.schema import RECORD_COLUMNS


def _subscription(servers: str, topics: Sequence[str], options: dict[str, str]) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), **options}


def read_topics(spark: SparkSession, servers: str, topics: Sequence[str], **options: str) -> DataFrame:
    """The records that the brokers ``servers`` hold of ``topics`` now; ``options`` go to Spark's Kafka source."""
    return from_kafka_rows(spark.read.format("kafka").options(**_subscription(servers, topics, options)).load())


def read_topic_stream(spark: SparkSession, servers: str, topics: Sequence[str], **options: str) -> DataFrame:
    """The records of ``topics`` as a stream; its checkpoint keeps the positions."""
    return from_kafka_rows(spark.readStream.format("kafka").options(**_subscription(servers, topics, options)).load())


def write_topics(df: DataFrame, servers: str, *, keep_partition: bool = True, **options: str) -> None:
    """Send records to the topics they name."""
    rows = to_kafka_rows(df, keep_partition=keep_partition)
    rows.write.format("kafka").options(**{"kafka.bootstrap.servers": servers, **options}).mode("append").save()


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Kafka source rows (binary key/value) as records of the record schema."""
    return df.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    ).select(*RECORD_COLUMNS)


def to_kafka_rows(df: DataFrame, *, keep_partition: bool = True) -> DataFrame:
    """Records as Kafka sink rows: key and value as UTF-8 bytes, topic, and the chosen partition."""
    cols = [
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic").cast("string").alias("topic"),
    ]
    if keep_partition and "partition" in df.columns:
        cols.append(F.col("partition").cast("int").alias("partition"))
    return df.select(*cols)
