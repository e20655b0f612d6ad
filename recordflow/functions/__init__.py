"""Column expressions: routing hash, UTF-16 length, audit lines, encodings."""

from recordflow.functions.hashing import key_hash, key_hash_sql, partition_for_key, spread_partition
from recordflow.functions.text import (
    audit_line,
    longer_than,
    normal_key,
    utf16_length,
    utf8_bytes,
    utf8_text,
)

__all__ = [
    "key_hash",
    "key_hash_sql",
    "partition_for_key",
    "spread_partition",
    "audit_line",
    "longer_than",
    "normal_key",
    "utf16_length",
    "utf8_bytes",
    "utf8_text",
]
