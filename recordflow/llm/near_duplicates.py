"""Near duplicates by SimHash: fingerprints within a few bits, joined into components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.storage import stored

# Shingles whose bits are counted at a time, which bounds the memory a long text takes.
_BLOCK = 1 << 15


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number.

    The text is lower-cased (A-Z) and cut into words at ASCII white space;
    every run of ``words`` words is hashed by XXH64 with seed 42, repeats
    included, and a bit is set if it is set in over half of the hashes. A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found)) - 1
    starts, ends = starts[: len(starts) - width].tolist(), ends[width:].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for i in range(0, len(starts), _BLOCK):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[i : i + _BLOCK], ends[i : i + _BLOCK])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """(id, fingerprint) of every row of ``docs``."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links (index, index of the first member) that join all prints connected within ``distance`` bits.

    Every print reached is compared with those not reached yet, so a dense
    group costs little more than its size and gives one link per member.
    """
    # numpy counts the bits of a signed number's absolute value.
    prints = prints.view(np.uint64)
    left = np.arange(len(prints))
    while len(left):
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= distance
            new = left[near].tolist()
            left = left[~near]
            reached += new
            for i in new:
                yield i, first


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, words: int = 3, distance: int = 3
) -> DataFrame:
    """Fingerprint and component of every document.

    Documents link if their fingerprints differ in at most ``distance`` bits
    (3 at most). Returns the identifier, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest identifier reachable over links. Null and
    empty texts have fingerprint 0 and link like others. Rows without an
    identifier get the component of their fingerprint, null if no row with
    an identifier is in it.

    Fingerprints within 3 bits agree up to one bit in one of their halves.
    Each distinct fingerprint is entered under both halves and asks for the
    halves that have one more bit set: of two halves one bit apart, exactly
    one asks for the other. Full distances are verified among the
    fingerprints that meet. Copies share a fingerprint and count once here, so
    a large group of copies adds nothing, and a meeting point holds only
    the distinct fingerprints of one half.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3: halves of 32 bits are searched up to one bit apart")
    prints = stored(fingerprints(docs, id_column, text_column, words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprint-classes")
    half = F.when(F.col("side") == 0, F.shiftrightunsigned("fingerprint", 32)).otherwise(
        F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    )
    flip = F.expr("shiftleft(1L, bit)")
    asked = (
        classes.where("node IS NOT NULL")
        .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("half", half)
        .withColumn("bit", F.explode(F.expr("sequence(0, 32)")))
        .where((F.col("bit") == 32) | (F.col("half").bitwiseAND(flip) == 0))
        .select(
            "side",
            F.when(F.col("bit") == 32, F.col("half")).otherwise(F.col("half").bitwiseOR(flip)).alias("key"),
            (F.col("bit") == 32).alias("entered"),
            F.struct("node", "fingerprint").alias("print"),
        )
    )
    meetings = (
        asked.groupBy("side", "key")
        .agg(F.max("entered").alias("entered"), F.collect_list("print").alias("prints"))
        .where(F.col("entered") & (F.size("prints") > 1))
        .select(F.expr("array_sort(prints)").alias("prints"))
        .select("prints.node", "prints.fingerprint")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above, below = [], []
            for nodes, found in zip(batch.column(0), batch.column(1)):
                names = nodes.values
                for i, first in spanning_links(found.values.to_numpy(), distance):
                    above.append(names[i].as_py())
                    below.append(names[first].as_py())
            kind = batch.schema.field(0).type.value_type
            yield pa.RecordBatch.from_arrays([pa.array(above, kind), pa.array(below, kind)], ["a", "b"])

    kind = classes.schema["node"].dataType.simpleString()
    components = connected_components(meetings.mapInArrow(link, f"a {kind}, b {kind}"))
    labels = stored(
        classes.join(components, F.col("node") == F.col("member"), "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        ),
        "fingerprint-labels",
    )
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits: int) -> DataFrame:
    """``docs`` with only the document of the smallest identifier of each component.

    Rows that repeat an identifier are one document and stay or go together;
    rows without an identifier stay.
    """
    found = near_duplicates(docs, id_column, text_column, **limits)
    dropped = found.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_column] == F.col("_dropped"), "left_anti")
