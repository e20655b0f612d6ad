"""Word-piece token counts by a linear longest-match automaton, without building the pieces."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tokens import PerWorker, read_definition


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and its byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


def vocabulary_of(definition: str) -> tuple[list[bytes], list[bytes]]:
    """Pieces that begin a word and pieces that continue one, from a byte-level tokenizer definition.

    A token with a leading space begins a word; one without any space
    continues one, and single bytes do both, so that every word has pieces.
    """
    symbols = byte_symbols()
    tokens = [bytes(symbols[c] for c in t) for t in json.loads(definition)["model"]["vocab"] if all(c in symbols for c in t)]
    single = [t for t in tokens if len(t) == 1]
    return [*{*single, *(t[1:] for t in tokens if t[:1] == b" " and len(t) > 1)}], [t for t in tokens if b" " not in t]


class PieceCounter:
    """Counts the pieces that greedy longest match cuts a word into.

    The method is that of Song et al., "Fast WordPiece Tokenization" (2021).
    All pieces stand in one trie, those that continue a word under a node of
    their own. Where no child fits, the longest pieces of what was read so far
    are popped: their number and the node that the unread rest leads to are
    known beforehand for every node. Each byte is so read once. A word that
    cannot be cut into pieces counts as one, the unknown piece.
    """

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes], limit: int = 400_000):
        # Node 0 begins a word, node 1 continues one.
        self._next: list[dict[int, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for byte in piece:
                    if byte not in self._next[node]:
                        self._next[node][byte] = len(self._next)
                        self._next.append({})
                        ends.append(False)
                    node = self._next[node][byte]
                ends[node] |= node != root
        self._fail, self._popped = self._links(ends)
        self._known: dict[bytes, int] = {}
        self._limit = limit

    def _links(self, ends: list[bool]) -> tuple[list[int], list[int]]:
        """For each node where matching goes on after a miss (-1: nowhere) and the pieces popped by then."""
        fail, popped = [-1] * len(ends), [0] * len(ends)
        nodes = deque([0, 1])
        while nodes:
            parent = nodes.popleft()
            for byte, node in self._next[parent].items():
                nodes.append(node)
                if ends[node]:
                    fail[node], popped[node] = 1, 1
                    continue
                at, count = fail[parent], popped[parent]
                while at >= 0 and byte not in self._next[at]:
                    at, count = fail[at], count + popped[at]
                if at >= 0:
                    fail[node], popped[node] = self._next[at][byte], count
        return fail, popped

    def count(self, word: bytes) -> int:
        """Pieces of one word; 0 for an empty one."""
        node, count = 0, 0
        for byte in word:
            while byte not in self._next[node]:
                count += self._popped[node]
                node = self._fail[node]
                if node < 0:
                    return 1
            node = self._next[node][byte]
        while node > 1:
            count += self._popped[node]
            node = self._fail[node]
        return count if node >= 0 else 1

    def total(self, text: bytes | None) -> tuple[int, int]:
        """(words, pieces) of a text; words are parted by ASCII white space."""
        words = (text or b"").split()
        known = self._known
        if len(known) > self._limit:
            known.clear()
        for word in {w for w in words if w not in known}:
            known[word] = self.count(word)
        return len(words), sum(map(known.__getitem__, words))


def count_word_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Identifier, ``n_words`` and ``n_tokens`` of every row of ``docs``.

    ``tokenizer`` is the path of a byte-level definition whose vocabulary
    gives the pieces. Null and empty texts count 0; rows that repeat an
    identifier are each counted.
    """
    first, later = vocabulary_of(read_definition(tokenizer))
    counter = PerWorker(docs.sparkSession, lambda: PieceCounter(first, later))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [counter.get().total(t.as_py()) for t in batch.column(1)]
            words, pieces = zip(*totals) if totals else ((), ())
            columns = [batch.column(0), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_tokens"])

    counted = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
