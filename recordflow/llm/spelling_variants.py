"""Words that are one letter apart, and the common form behind each rare spelling.

Two words one edit apart have nearly the same letters: as binary vectors over
letters and their repeats they differ in at most two places, in one if a letter
was inserted or deleted. Signatures as in Arasu et al., "Efficient Exact
Set-Similarity Joins" (PartEnum, 2006), find them: the alphabet is partitioned
into one class more than the vectors may differ in, so two such words agree in
the letters of one class at least. Words with an equal signature are joined and
their edit distance is verified.

An edit also leaves one half of a word as it was. Each signature holds one half
besides its class of letters, which keeps the words under one signature few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import stored

# Runs of the letters A-Z, a-z and those of Latin-1.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, text_column: str = "text", *, letters: int = 7, times: int = 2) -> DataFrame:
    """``word`` and ``n``, its number, of all words with ``letters`` letters and ``times`` occurrences or more.

    Words are runs of Latin letters, of which only A-Z are lower-cased. Null texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_column), F.lit(WORD), F.lit(0))).alias("run"))
    written = runs.where(F.length("run") >= letters).groupBy("run").agg(F.count("*").alias("n"))
    words = written.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= times)


def _letter_values() -> np.ndarray:
    """A random number for each Latin-1 letter; their sum names a multiset of letters."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
    values[0] = 0
    return values


def _classes(count: int) -> np.ndarray:
    """The class of each letter, neighbours in the alphabet in different ones."""
    return np.arange(256) % count


def _mix(*parts: np.ndarray | int) -> np.ndarray:
    found = np.uint64(1)
    for part in parts:
        found = (found ^ np.asarray(part).astype(np.uint64)) * _FACTOR
        found = found ^ (found >> np.uint64(32))
    return found


def signatures(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(number of the word, signature, role) arrays for Latin-1 words.

    Words that differ by a replaced letter meet under a signature of role 0.
    Of words that differ by an inserted one, the shorter has role 1 and the longer role 2.
    """
    held = np.array([w.encode("latin-1") for w in words])
    letters = held.view(np.uint8).reshape(len(words), -1)
    lengths = (letters > 0).sum(axis=1)
    numbers = np.arange(len(words))
    values = _letter_values()
    # Hashes of all beginnings, and of all endings read backwards.
    backwards = np.take_along_axis(letters, (lengths[:, None] - 1 - np.arange(letters.shape[1])) % letters.shape[1], axis=1)
    halves = []
    for side in (letters, backwards):
        running, columns = np.zeros(len(words), np.uint64), [np.zeros(len(words), np.uint64)]
        for column in side.T:
            running = (running ^ column) * _FACTOR
            running = running ^ (running >> np.uint64(29))
            columns.append(running)
        halves.append(np.stack(columns, axis=1))
    for role, differ in ((0, 2), (1, 1), (2, 1)):
        classes = _classes(differ + 1)
        shorter = lengths - (role == 2)
        for side, half in enumerate(halves):
            kept = half[numbers, shorter // 2]
            for part in range(differ + 1):
                same = np.where(classes == part, values, np.uint64(0))[letters].sum(axis=1, dtype=np.uint64)
                yield numbers, _mix(differ, side, part, shorter, kept, same), np.full(len(words), role, np.int8)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of ``words`` (word, n) that one inserted, deleted or replaced letter parts.

    Each pair is given both ways. Words must be distinct and hold no letters beyond Latin-1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for numbers, found, role in signatures(batch.column(0).to_pylist()):
                    columns = [found.view(np.int64), role]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *batch.columns], ["signature", "role", "word", "n"])

    signed = words.select("word", "n").mapInArrow(run, "signature long, role byte, word string, n long")
    signed = stored(signed, "word-signatures")
    left = signed.where("role < 2").select("signature", F.struct("word", "n").alias("a"), "role")
    right = signed.where("role <> 1").select("signature", F.struct("word", "n").alias("b"), F.col("role").alias("other"))
    # Neither side ever leaves the join with a pair that was not verified.
    apart = F.expr("(role = 1 OR a.word < b.word) AND levenshtein(a.word, b.word, 1) = 1")
    pairs = left.join(right, "signature").where(apart).select("a", "b").distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("p")).select(
        "p.a.word", "p.a.n", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n")
    )


def spelling_variants(words: DataFrame, *, ratio: int = 10) -> DataFrame:
    """The common form behind each of the distinct ``words`` (word, n).

    The form of a word is the most frequent word one letter apart, of several the
    first in code-point order, if it is at least ``ratio`` times as frequent; else
    null. ``root`` is where following the forms ends: the word itself without a form.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one letter apart) and ``form_n``.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most")
    )
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(
            -F.col("most.less") >= ratio * F.col("n"),
            F.struct(F.col("most.near").alias("word"), (-F.col("most.less")).alias("n")),
        ).alias("form"),
    )
    found = stored(found, "word-forms")
    # Each step doubles how far a word sees, and every form is `ratio` times as frequent as the one before.
    roots = stored(found.where("form IS NOT NULL").select("word", F.col("form.word").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        further = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = stored(further, "word-roots")
    return found.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.n").alias("form_n"),
    )
