"""Toxic texts, found by a bag of character n-gram embeddings and a linear softmax.

Every word is the mean of the vectors of its character n-grams, a passage of a
few words the mean of these, and a linear softmax reads the passage (after Joulin
et al., "Bag of Tricks for Efficient Text Classification", 2016). Vectors and
softmax are trained together. A misspelling that was never seen shares most
n-grams with the word it comes from, and so its vector.

A text is as toxic as its most toxic passage, in training as in scoring: an
insult counts as much in a long text as in a short one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tokens import PerWorker

# Runs of letters; a longer run counts as several words.
_WORD = re.compile(r"[^\W\d_]{1,32}")
_SIZES = (3, 4, 5)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> Iterator[str]:
    return map(re.Match.group, _WORD.finditer((text or "").lower()))


def word_grams(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of every character n-gram of each word, its borders marked; ``buckets`` is a power of two."""
    points = np.array([f"<{w}>" for w in words]).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    rows, grams = [], []
    for size in _SIZES:
        places = max(points.shape[1] - size + 1, 0)
        found = np.full((len(words), places), size, np.uint64)
        for i in range(size):
            found = (found ^ points[:, i : i + places]) * _FACTOR
            found ^= found >> np.uint64(29)
        # Zeros follow a word shorter than the longest.
        row, place = np.nonzero(points[:, size - 1 :])
        rows.append(row)
        grams.append((found[row, place] & np.uint64(buckets - 1)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(grams)


def _passage_means(margins: np.ndarray, size: int) -> np.ndarray:
    """The mean of every ``size`` neighbouring values, the last ones alone; 0 if there are none."""
    if not len(margins):
        return np.zeros(1)
    begins = np.arange(0, len(margins), size)
    return np.add.reduceat(margins, begins) / np.diff(begins, append=len(margins))


@dataclass
class ToxicityModel:
    """The n-gram vectors, the softmax weights and biases of the labels 0 and 1, and the words of a passage."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    passage: int

    def gram_margins(self) -> np.ndarray:
        """How much each n-gram speaks for label 1 against label 0, without the biases."""
        return self.vectors @ (self.weights[1] - self.weights[0])


class Scorer:
    """Scores texts, working out each distinct word once.

    ``limit`` bounds the words kept; when it is reached they are gathered anew.
    """

    def __init__(self, model: ToxicityModel, limit: int = 500_000):
        self._model, self._limit = model, limit
        self._grams = model.gram_margins()
        self._known: dict[str, float] = {}

    def _learn(self, words: list[str]) -> None:
        """Keep what each word by itself speaks for label 1: the mean over its n-grams."""
        rows, grams = word_grams(words, len(self._grams))
        margins = np.bincount(rows, self._grams[grams], len(words)) / np.bincount(rows, minlength=len(words))
        self._known.update(zip(words, margins.tolist()))

    def score(self, text: str | None, block: int = 25_000) -> float:
        """The probability of label 1; ``block`` passages are held at a time."""
        size, words, most = self._model.passage, _words(text), -np.inf
        while True:
            part = list(islice(words, block * size))
            if new := list(set(part).difference(self._known)):
                if len(self._known) + len(new) > self._limit:
                    self._known.clear()
                    new = list(set(part))
                self._learn(new)
            if part or most == -np.inf:
                values = np.fromiter(map(self._known.__getitem__, part), float, len(part))
                most = max(most, float(_passage_means(values, size).max()))
            if len(part) < block * size:
                return float(1 / (1 + np.exp(self._model.biases[0] - self._model.biases[1] - most)))


def train(
    texts: Sequence[str], labels: Sequence[int], *, passage: int = 4, buckets: int = 1 << 17, dimensions: int = 8,
    least: int = 8, steps: int = 40, rate: float = 0.3, seed: int = 7,
) -> ToxicityModel:
    """Vectors and softmax fitted to labelled texts by Adagrad, both labels weighing the same.

    N-grams of fewer than ``least`` words of the texts keep the vector zero, as unseen ones have.
    If one label is missing, all texts get the other one; without any text label 0.
    """
    random = np.random.default_rng(seed)
    vectors, weights, biases = np.zeros((buckets, dimensions)), random.normal(0, 1, (2, dimensions)), np.zeros(2)
    wanted = np.array(labels, float)
    if not 0 < wanted.sum() < len(wanted):
        biases[int(wanted.any())] = 20
        return ToxicityModel(vectors, weights, biases, passage)
    known: dict[str, int] = {}
    numbers = [np.array([known.setdefault(w, len(known)) for w in _words(t)], np.int64) for t in texts]
    parts = np.array([max(-(-len(n) // passage), 1) for n in numbers])
    begins = np.cumsum(parts) - parts
    place = np.concatenate([first + np.arange(len(n)) // passage for first, n in zip(begins, numbers)])
    word, owners = np.concatenate(numbers), np.repeat(np.arange(len(texts)), parts)
    share = 1 / np.bincount(place, minlength=len(owners))[place]
    rows, grams = word_grams(list(known), buckets)
    in_word = 1 / np.bincount(rows)[rows]
    common = np.bincount(grams, np.bincount(word)[rows], buckets) >= least

    importance = np.where(wanted == 1, 0.5 / wanted.sum(), 0.5 / (1 - wanted).sum())
    squares = [np.full(a.shape, 1e-8) for a in (vectors, weights, biases)]
    for _ in range(steps):
        across = weights[1] - weights[0]
        margins = np.bincount(rows, (vectors @ across)[grams] * in_word, len(known))
        means = np.bincount(place, margins[word] * share, len(owners)) + biases[1] - biases[0]
        most = np.maximum.reduceat(means, begins)
        top = np.flatnonzero(means == most[owners])
        top = top[np.unique(owners[top], return_index=True)[1]]
        error = np.zeros(len(owners))
        error[top] = (1 / (1 + np.exp(-most)) - wanted) * importance
        pull = np.bincount(grams, np.bincount(word, share * error[place], len(known))[rows] * in_word, buckets) * common
        toward = pull @ vectors
        slopes = np.outer(pull, across), np.array([-toward, toward]), np.array([-error.sum(), error.sum()])
        for values, slope, square in zip((vectors, weights, biases), slopes, squares):
            square += slope**2
            values -= rate * slope / np.sqrt(square)
    return ToxicityModel(vectors, weights, biases, passage)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_column: str = "text", label_column: str = "toxic", *,
    sample: int = 2500, longest: int = 10_000,
) -> ToxicityModel:
    """A model fitted to a sample of the texts of ``docs`` that ``labels`` marks; ``key`` connects the two.

    Per label it takes ``sample`` texts of at most ``longest`` characters, those
    of the smallest hashes, so that runs agree; the model then scores texts of any
    length. Rows whose key, text or label is null teach nothing; labels are 0 and 1.
    Only the keys and hashes of texts are joined to the labels, and the texts of
    the sample are read afterwards.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text_column}`").alias("text"))
    rows = rows.where(F.length("text") <= longest)
    marks = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label_column}`").cast("int").alias("label"))
    marked = rows.select("key", F.xxhash64("text").alias("hash")).join(marks.where("label IN (0, 1)"), "key").distinct()
    chosen = [marked.where(F.col("label") == label).orderBy("hash", "key").limit(sample).collect() for label in (0, 1)]
    keys = docs.sparkSession.createDataFrame([r for part in chosen for r in part], marked.schema)
    taken = rows.join(F.broadcast(keys), "key").where(F.xxhash64("text") == F.col("hash")).distinct().orderBy("hash", "key", "label")
    found = taken.select("text", "label").collect()
    return train([row["text"] for row in found], [row["label"] for row in found])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text", *, keep: Sequence[str] | None = None
) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every text, beside the row itself as ``doc``.

    ``keep`` names the columns that ``doc`` holds, all by default. Null and
    empty texts, and those without letters, get the score of a passage without words.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)))
    rows = docs.select(kept.alias("doc"), F.col(text_column).alias("text"))
    scorer = PerWorker(docs.sparkSession, lambda: Scorer(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([scorer.get().score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc", "score"])

    found = rows.mapInArrow(run, rows.select("doc", F.lit(0.0).alias("score")).schema)
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
