"""The key routing hash.

Keyed records go to partition ``murmur2(utf8(key)) & 0x7fffffff mod n``: the
32-bit MurmurHash2 with seed 0x9747b28c and multiplier 0x5bd1e995, reading
the key's UTF-8 bytes as little-endian four-byte blocks.

Spark has no MurmurHash2, so there are two implementations:

- ``key_hash`` (used by the library): a vectorized numpy kernel run as an
  Arrow UDF. It reads each Arrow batch's string offsets and bytes directly
  and hashes all keys of the batch together, one four-byte block at a time.
- ``key_hash_sql``: the same hash from built-in functions only, folding the
  blocks with ``aggregate``. It needs no Python, but Spark interprets
  higher-order functions row by row and it measured about 25 times slower.

Both keep arithmetic below 2**64 and mask back to 32 bits after each
multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 parameters used for key routing: seed, multiplier.
SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995
_MASK32 = 0xFFFFFFFF


def _mul(x: Column) -> Column:
    return (x * F.lit(MULTIPLIER)).bitwiseAND(F.lit(_MASK32))


def _xor_shift(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, bits))


def _byte(hexed: Column, index: Column) -> Column:
    """Unsigned value of byte ``index`` (0-based) of a hex-encoded byte string."""
    return F.conv(F.substr(hexed, index * 2 + 1, F.lit(2)), 16, 10).cast("bigint")


def _block(hexed: Column, block: Column) -> Column:
    """The little-endian 32-bit word at block ``block`` (0-based)."""
    start = block * 8 + 1
    word = F.concat(
        F.substr(hexed, start + 6, F.lit(2)),
        F.substr(hexed, start + 4, F.lit(2)),
        F.substr(hexed, start + 2, F.lit(2)),
        F.substr(hexed, start, F.lit(2)),
    )
    return F.conv(word, 16, 10).cast("bigint")


def murmur2_unsigned(key: Column) -> Column:
    """The 32-bit MurmurHash2 of ``key``'s UTF-8 bytes, as a value in 0..2**32-1."""
    data = key.cast("binary")
    length = F.octet_length(data).cast("bigint")
    hexed = F.hex(data)
    blocks = F.shiftright(length, 2)
    block_ids = F.when(blocks > 0, F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(
        F.array().cast("array<bigint>")
    )

    def mix(h: Column, i: Column) -> Column:
        k = _block(hexed, i)
        k = _mul(k)
        k = k.bitwiseXOR(F.shiftright(k, 24))
        k = _mul(k)
        return _mul(h).bitwiseXOR(k)

    start = F.lit(SEED).cast("bigint").bitwiseXOR(length)
    h = F.aggregate(block_ids, start, mix)
    rest = length - blocks * 4
    tail_at = blocks * 4
    tail = (
        F.when(rest > 0, _byte(hexed, tail_at)).otherwise(F.lit(0).cast("bigint"))
        .bitwiseXOR(F.when(rest > 1, F.shiftleft(_byte(hexed, tail_at + 1), 8)).otherwise(0))
        .bitwiseXOR(F.when(rest > 2, F.shiftleft(_byte(hexed, tail_at + 2), 16)).otherwise(0))
    )
    h = F.when(rest > 0, _mul(h.bitwiseXOR(tail))).otherwise(h)
    h = _xor_shift(h, 13)
    h = _mul(h)
    h = _xor_shift(h, 15)
    return F.when(key.isNotNull(), h)


def key_hash_sql(key: Column) -> Column:
    """MurmurHash2 of the key with the sign bit cleared, from built-in functions only."""
    return murmur2_unsigned(key).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


_M64 = np.uint64(MULTIPLIER)
_MASK64 = np.uint64(_MASK32)


def _mix_rows(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """MurmurHash2 (unsigned) of rows of a zero-padded byte matrix with the given lengths."""
    h = (np.uint64(SEED) ^ lengths.astype(np.uint64)) & _MASK64
    words = np.ascontiguousarray(matrix).view("<u4").astype(np.uint64)
    blocks = lengths // 4
    for b in range(words.shape[1]):
        active = blocks > b
        if not active.any():
            break
        k = (words[:, b] * _M64) & _MASK64
        k ^= k >> np.uint64(24)
        k = (k * _M64) & _MASK64
        h = np.where(active, ((h * _M64) & _MASK64) ^ k, h)
    rest = lengths % 4
    at = blocks * 4
    rows = np.arange(len(lengths))
    last = matrix.shape[1] - 1

    def tail_byte(i: int) -> np.ndarray:
        return np.where(rest > i, matrix[rows, np.minimum(at + i, last)], 0).astype(np.uint64)

    tail = tail_byte(0) ^ (tail_byte(1) << np.uint64(8)) ^ (tail_byte(2) << np.uint64(16))
    h = np.where(rest > 0, ((h ^ tail) * _M64) & _MASK64, h)
    h ^= h >> np.uint64(13)
    h = (h * _M64) & _MASK64
    h ^= h >> np.uint64(15)
    return h


def murmur2_positive(keys: pa.Array) -> pa.Array:
    """Hash every string of an Arrow array; keys are grouped by length class to bound padding."""
    if isinstance(keys, pa.ChunkedArray):
        keys = keys.combine_chunks()
    keys = keys.cast(pa.large_string())
    n = len(keys)
    out = np.zeros(n, dtype=np.int64)
    if n:
        offsets = np.frombuffer(keys.buffers()[1], dtype=np.int64)[keys.offset : keys.offset + n + 1]
        data_buffer = keys.buffers()[2]
        data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
        starts = offsets[:-1]
        lengths = offsets[1:] - starts
        classes = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for c in np.unique(classes):
            idx = np.flatnonzero(classes == c)
            width = max(int(lengths[idx].max() + 3) // 4 * 4, 4)
            cols = np.arange(width)
            inside = cols[None, :] < lengths[idx][:, None]
            pos = np.where(inside, starts[idx][:, None] + cols[None, :], 0)
            matrix = np.where(inside, data[pos] if data.size else 0, 0).astype(np.uint8)
            out[idx] = (_mix_rows(matrix, lengths[idx]) & np.uint64(0x7FFFFFFF)).astype(np.int64)
    return pa.array(out.astype(np.int32), mask=keys.is_null().to_numpy(zero_copy_only=False))


_udfs: dict[str, object] = {}


def key_hash(key: Column) -> Column:
    """MurmurHash2 of the key with the sign bit cleared: an INT in 0..2**31-1; NULL for NULL."""
    if "key_hash" not in _udfs:
        _udfs["key_hash"] = F.arrow_udf(murmur2_positive, "int")
    return _udfs["key_hash"](key)


def partition_for_key(key: Column, partition_count: Column | int) -> Column:
    """Default routing of a keyed record: hash mod partition count; NULL for a NULL key."""
    n = partition_count if isinstance(partition_count, Column) else F.lit(partition_count)
    return F.pmod(key_hash(key), n.cast("int")).cast("int")


def spread_partition(partition_count: Column | int, *columns: Column) -> Column:
    """A repeatable partition for a keyless record, spread by a hash of ``columns``."""
    n = partition_count if isinstance(partition_count, Column) else F.lit(partition_count)
    return F.pmod(F.xxhash64(*columns), n.cast("bigint")).cast("int")
