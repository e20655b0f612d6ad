"""Token ids in compact binary files, in document order.

A file holds whole documents one after another as blocks of ids (patched
frame of reference, after Zukowski et al., "Super-Scalar RAM-CPU Cache
Compression", 2006). Of each block the minimum is subtracted; the rest is
packed at the width that holds a set share of the values, and the values that
need more bits follow in an exception list. All numbers are little-endian:

    magic  8 bytes  "TOKPFOR1"
    blocks          one after another, each:
        minimum u32, values u32, exceptions u32, width u8, 3 bytes unused,
        packed values (8-byte words), exception places u32, exception values u32
    documents       end of each document in ids, u64
    index           start of each block in bytes, u64
    footer          number of ids u64, documents u64, blocks u64, ids per block u64

The index and the document ends let a reader fetch any document alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from recordflow.config import work_dir
from recordflow.llm.tokens import PerWorker, WordEncoder, read_definition

MAGIC = b"TOKPFOR1"
BLOCK = 4096


def pack_block(ids: np.ndarray, share: float = 0.9) -> bytes:
    """One block of unsigned 32-bit ids; ``share`` of them fit the packed width."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint64)
    width = int(np.partition(rest, (at := int(share * (len(rest) - 1))))[at]).bit_length()
    large = np.flatnonzero(rest >> np.uint64(width))
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = np.packbits(bits.reshape(-1), bitorder="little").tobytes()
    packed += bytes(-len(packed) % 8)
    head = np.array([low, len(ids), len(large), width], "<u4").tobytes()
    return head + packed + large.astype("<u4").tobytes() + rest[large].astype("<u4").tobytes()


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of the block that begins at ``data``."""
    low, count, exceptions, width = np.frombuffer(data[:16], "<u4").tolist()
    size = -(-count * width // 64) * 8
    bits = np.unpackbits(np.frombuffer(data[16 : 16 + size], np.uint8), count=count * width, bitorder="little")
    full = np.zeros((count, 32), np.uint8)
    full[:, :width] = bits.reshape(count, width)
    ids = np.packbits(full, axis=1, bitorder="little").reshape(-1).view("<u4").copy()
    lists = np.frombuffer(data[16 + size : 16 + size + 8 * exceptions], "<u4")
    ids[lists[:exceptions]] = lists[exceptions:]
    return ids + np.uint32(low)


class Writer:
    """Writes documents' ids to an open binary file, holding one block at a time."""

    def __init__(self, file):
        self._file = file
        self._left = b""
        self._index: list[int] = []
        self._ends: list[int] = []
        self._ids = 0
        self._at = file.write(MAGIC)

    def _block(self, data: bytes) -> None:
        self._index.append(self._at)
        self._at += self._file.write(pack_block(np.frombuffer(data, "<u4")))

    def add(self, ids: bytes) -> None:
        """Append one document (ids as little-endian unsigned 32-bit integers)."""
        self._ids += len(ids) // 4
        self._ends.append(self._ids)
        self._left += ids
        whole = len(self._left) - len(self._left) % (4 * BLOCK)
        for i in range(0, whole, 4 * BLOCK):
            self._block(self._left[i : i + 4 * BLOCK])
        self._left = self._left[whole:]

    def finish(self) -> None:
        if self._left:
            self._block(self._left)
        self._file.write(np.array(self._ends, "<u8").tobytes() + np.array(self._index, "<u8").tobytes())
        self._file.write(np.array([self._ids, len(self._ends), len(self._index), BLOCK], "<u8").tobytes())


def read_documents(file) -> Iterator[np.ndarray]:
    """The ids of each document of an open, seekable file, in order, a block at a time in memory."""
    size = file.seek(0, 2)
    file.seek(size - 32)
    _, documents, blocks, _ = np.frombuffer(file.read(32), "<u8").tolist()
    tables = size - 32 - 8 * (documents + blocks)
    file.seek(tables)
    ends = np.frombuffer(file.read(8 * documents), "<u8")
    index = [*np.frombuffer(file.read(8 * blocks), "<u8").tolist(), tables]
    held, first, at, begin = np.zeros(0, np.uint32), 0, 0, 0
    for end in ends.tolist():
        parts = [held[begin - first : end - first]]
        while first + len(held) < end:
            first += len(held)
            file.seek(index[at])
            held = unpack_block(memoryview(file.read(index[at + 1] - index[at])))
            at += 1
            parts.append(held[: end - first])
        yield np.concatenate(parts)
        begin = end


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    end_id: int = 0,
    documents_per_file: int = 1_000_000,
) -> DataFrame:
    """Encode all texts and write their ids under ``path``, in ascending order of the identifier.

    ``tokenizer`` is the path of a byte-level BPE definition of the tokenizers
    library. Null texts are empty; every document ends with ``end_id``. Rows
    without an identifier come first, rows that repeat one in the order
    of a hash of their texts.

    Returns the list of files in order, also kept as a table under
    ``path``/files: ``file``, ``start`` (ids in all files before it),
    ``n_tokens`` and the identifiers of its documents (``ids``). Only files
    named there count. A task that runs twice writes a second file under
    another name, which the list leaves out.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer)
    encoder = PerWorker(spark, lambda: WordEncoder(definition))
    folder = f"{path.rstrip('/')}/tokens"
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = _open(folder)
        system.create_dir(inner, recursive=True)
        rows_left = ((i, t) for b in batches for i, t in _encoded(b, encoder.get()))
        row = next(rows_left, None)
        while row:
            name, ids, count = f"{uuid.uuid4().hex}.tok", [], 0
            with system.open_output_stream(f"{inner}/{name}") as file:
                writer = Writer(file)
                while row and len(ids) < documents_per_file:
                    writer.add(row[1] + end)
                    ids.append(row[0])
                    count += len(row[1]) // 4 + 1
                    row = next(rows_left, None)
                writer.finish()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_tokens": [count], "ids": [ids]}, schema)

    id_type = to_arrow_type(docs.schema[id_column].dataType)
    schema = pa.schema([("file", pa.string()), ("n_tokens", pa.int64()), ("ids", pa.list_(id_type))])
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    written = ordered.mapInArrow(write, f"file string, n_tokens long, ids array<{kind}>")
    written = written.withColumn("place", F.monotonically_increasing_id())
    written.write.parquet(f"{path.rstrip('/')}/files")
    return token_file_list(spark, path)


def _encoded(batch: pa.RecordBatch, encoder: WordEncoder, size: int = 4 << 20) -> Iterator[tuple[object, bytes]]:
    """Identifier and ids of each row; texts of about ``size`` bytes are encoded at a time."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
    begins = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
        part = batch.slice(begin, end - begin)
        yield from zip(part.column(0).to_pylist(), encoder.encode(part.column(1)))


def token_file_list(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` in document order; their number is that of the tasks that wrote them."""
    files = spark.read.parquet(f"{path.rstrip('/')}/files")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return files.join(starts, "file")


def token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document read back from the files: identifier, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    folder = f"{path.rstrip('/')}/tokens"
    files = token_file_list(spark, path).select("file", "start", "ids")
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = _open(folder)
        for batch in batches:
            for name, start, names in zip(*(batch.column(i) for i in range(3))):
                with system.open_input_file(f"{inner}/{name.as_py()}") as file:
                    counts, sums = [], []
                    for ids in read_documents(file):
                        counts.append(len(ids))
                        sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                starts = start.as_py() + np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64)
                columns = [names.values, pa.array(starts), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])

    # Dealt out by number: Spark would drop a repartition by file, as the join has one, and merge the short list into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(read, f"id {kind}, start long, n_tokens long, ids_crc32 long")


def encode_to_files(docs: DataFrame, tokenizer: str, path: str | None = None, **columns: str) -> DataFrame:
    """Write ``docs`` as token files, by default in a new shared working folder, and read them back."""
    path = path or work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer, **columns)
    return token_documents(docs.sparkSession, path)
