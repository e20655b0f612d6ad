"""recordflow: keyed record logs and changelog tables on Spark DataFrames.

The library reads record logs (key, value, topic, partition, offset,
timestamp), reduces changelogs to tables, joins streams to tables as of a
time or against current state, routes records to partitions by key, tracks
consumer progress, turns text files into records and records into text, and
runs user record processors, in batch and in Structured Streaming.
"""

from recordflow.schema import RECORD_COLUMNS, RECORD_SCHEMA, POSITION

__all__ = ["RECORD_COLUMNS", "RECORD_SCHEMA", "POSITION"]
