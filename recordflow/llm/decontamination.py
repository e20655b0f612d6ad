"""Benchmark passages in documents, found up to a few edits."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from recordflow.llm.tokens import PerWorker


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


class Pattern:
    """A passage prepared for Myers' bit-parallel distance (1999), one bit per character."""

    def __init__(self, text: str):
        self.text, self.full, self.last = text, (1 << len(text)) - 1, 1 << (len(text) - 1)
        self._places: dict[str, int] = {}
        for i, character in enumerate(text):
            self._places[character] = self._places.get(character, 0) | 1 << i

    def best(self, window: str) -> tuple[int, int]:
        """(edits, end) of the part of ``window`` nearest to the passage; the first such end."""
        up, down, edits = self.full, 0, len(self.text)
        least = (edits, 0)
        for end, character in enumerate(window, 1):
            same = self._places.get(character, 0)
            across = (((same & up) + up) ^ up) | same | down
            right = down | ~(across | up) & self.full
            left = up & across
            if right & self.last:
                edits += 1
            elif left & self.last:
                edits -= 1
            # The passage may begin anywhere in the window, so no edit enters from above.
            right, left = right << 1 & self.full, left << 1 & self.full
            same |= down
            up, down = left | ~(same | right) & self.full, right & same
            if edits < least[0]:
                least = edits, end
        return least


class PassageFinder:
    """Finds passages within an error budget of ``edits`` per character of the passage.

    A passage with budget k is split into k + 1 pieces. Wherever it occurs
    with at most k edits, at least one piece occurs unchanged, at most k
    places from where the others put it. One automaton finds all pieces of
    all passages, and only the text around such a hit is compared in full.
    """

    def __init__(self, passages: list[tuple[object, str]], edits: float):
        self._passages, self._pieces = [], ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for name, text in passages:
            text = plain(text)
            if not text:
                continue
            budget = int(len(text) * edits)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                found.setdefault(text[a:b], []).append((len(self._passages), a))
            self._passages.append((name, Pattern(text), budget))
        for piece, places in found.items():
            self._pieces.add_word(piece, (len(piece), places))
        if found:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[object, int]]:
        """(name, edits) of every passage in ``text``, with the fewest edits of its occurrences."""
        text = plain(text)
        if not self._passages or not text:
            return []
        starts: dict[int, set[int]] = {}
        for end, (length, places) in self._pieces.iter(text):
            for number, offset in places:
                starts.setdefault(number, set()).add(end + 1 - length - offset)
        found = []
        for number, begins in starts.items():
            name, pattern, budget = self._passages[number]
            least = budget + 1
            for first, last in _runs(sorted(begins), 2 * budget):
                if text.startswith(pattern.text, max(first, 0)):
                    least = 0
                    break
                window = text[max(first - budget, 0) : last + len(pattern.text) + budget]
                least = min(least, pattern.best(window)[0])
            if least <= budget:
                found.append((name, least))
        return found


def _runs(places: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of places at most ``gap`` apart."""
    first = last = places[0]
    for place in places[1:]:
        if place - last > gap:
            yield first, last
            first = place
        last = place
    yield first, last


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, block_chars: int) -> Iterator[list[tuple[object, str]]]:
    """The distinct passages, streamed in blocks of about ``block_chars`` characters."""
    block, held = [], 0
    rows = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    for row in rows.distinct().orderBy("id", "text").toLocalIterator():
        block.append((row.id, row.text))
        held += len(row.text)
        if held >= block_chars:
            yield block
            block, held = [], 0
    if block:
        yield block


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    *,
    edits: float = 0.05,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """(document identifier, item identifier, ``edits``) for every benchmark text found in a document.

    Texts are compared in lower case with runs of white space as one space;
    an item matches where at most ``edits`` edits per character of it lead to
    a part of the document. Null and empty texts match nothing; rows that
    repeat an identifier are each searched. A long benchmark is searched for
    in blocks, each in one pass over the documents, which bounds what a worker holds.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = [rows.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    schema = f"id {kinds[0]}, item {kinds[1]}, edits int"
    item_type = to_arrow_type(benchmark.schema[item_column].dataType)
    found = docs.sparkSession.createDataFrame([], schema)
    for passages in _blocks(benchmark, item_column, item_text_column, block_chars):
        found = found.union(rows.mapInArrow(_search(docs, passages, edits, item_type), schema))
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "edits")


def _search(docs: DataFrame, passages: list[tuple[object, str]], edits: float, item_type: pa.DataType):
    finder = PerWorker(docs.sparkSession, lambda: PassageFinder(passages, edits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, items, distances = [], [], []
            for place, text in enumerate(batch.column(1)):
                for item, distance in finder.get().find(text.as_py()):
                    places.append(place)
                    items.append(item)
                    distances.append(distance)
            ids = batch.column(0).take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(items, item_type), pa.array(distances, pa.int32())], ["id", "item", "edits"]
            )

    return run


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits: float
) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark text."""
    kept = docs
    for passages in _blocks(benchmark, "item_id", "text", int(limits.get("block_chars", 20_000_000))):
        finder = PerWorker(docs.sparkSession, lambda passages=passages: PassageFinder(passages, limits.get("edits", 0.05)))

        def run(batches: Iterator[pa.RecordBatch], finder=finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_column))
                yield batch.filter(pa.array([not finder.get().find(t.as_py()) for t in texts], pa.bool_()))

        kept = kept.mapInArrow(run, docs.schema)
    return kept
