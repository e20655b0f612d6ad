"""Structured Streaming jobs over record logs.

Every job reads its inputs with ``readStream`` and a declared schema, keeps
a checkpoint, and writes either through a file sink (exactly-once by the
sink's own log) or through ``foreachBatch`` into a folder named by the batch
id, overwritten when a batch is retried, so a restart neither loses nor
repeats output. No watermark or state time limit is set: records are never
dropped for being late, so de-duplication and keyed state grow with the
number of positions and keys (use the RocksDB state store for large state).
"""
