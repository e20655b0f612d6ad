"""Fixed schemas of the record model."""

from pyspark.sql import types as T

# One record of a topic: an optional key, an optional value and its position.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# A record is identified by its position; repeated deliveries share it.
POSITION = ["topic", "partition", "offset"]

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("next_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType(), True),
        T.StructField("read_at", T.TimestampType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

SOURCE_POSITION_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType(), True),
        T.StructField("position", T.LongType(), True),
    ]
)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition_count", T.IntegerType(), True),
        T.StructField("cleanup_policy", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)
