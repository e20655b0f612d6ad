"""The languages of a document, as a mixture inferred from its letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.sizing import broadcast_if_small

# Trigrams of bytes are counted in this many hashed places.
PLACES = 1 << 16

# A to Z in lower case; all other ASCII characters part words; the bytes of other letters stay.
_LETTERS = np.array([b | 0x20 if chr(b).isalpha() else b if b >= 0x80 else 0x20 for b in range(0x80)] + [*range(0x80, 0x100)], np.uint8)


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed places of all letter trigrams, the word each is in, and the text each word is in.

    A word is taken with the space before and after it; words of one letter
    count too.
    """
    letters = _LETTERS[np.frombuffer(b" " + b"  ".join(texts) + b" ", np.uint8)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[1:-1]
    wide = letters.astype(np.uint32)
    places = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    inside = letters[1:-1] != 0x20
    begins = inside & (letters[:-2] == 0x20)
    return places[inside].astype(np.int64), np.cumsum(begins)[inside] - 1, owner[begins[: len(owner)]]


def learn_languages(
    docs: DataFrame, text_column: str, language_column: str, *, documents_per_language: int = 5_000, seed: int = 7
) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each trigram place in each of them.

    At most about ``documents_per_language`` labelled documents of a language
    are counted, picked by a hash of their text; all of them if it has fewer.
    Rows without text or language teach nothing.
    """
    labelled = docs.select(F.col(text_column).cast("binary").alias("text"), F.col(language_column).alias("lang")).dropna()
    known = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.least(F.lit(1.0), F.lit(float(documents_per_language)) / F.col("n"))
    picked = labelled.join(broadcast_if_small(known), "lang").where(
        F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                places, _, _ = trigrams([text.as_py()])
                totals[language] = totals.get(language, 0) + np.bincount(places, minlength=PLACES)
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            columns = [pa.array([language] * len(seen)), pa.array(seen), pa.array(counts[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "n"])

    counts = picked.select("lang", "text").mapInArrow(count, "lang string, place long, n long")
    # At most PLACES rows per language, however large the corpus.
    table = counts.groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    seen = np.full((PLACES, max(len(languages), 1)), 0.5)
    seen[table["place"], np.searchsorted(languages, table["lang"])] += table["n"]
    return languages, np.log(seen / seen.sum(axis=0)).astype(np.float32)


def mixtures(words: np.ndarray, owner: np.ndarray, texts: int, *, rounds: int = 6, penalty: float = 3.0) -> np.ndarray:
    """Share of each language (row) in each text (column), from the log-likelihoods of words (languages x words).

    Expectation-maximisation runs over all texts at once: each word is dealt
    to the languages by their likelihood and present shares, and the shares
    become the mean of what was dealt. This is done for the one, two, ...
    leading languages of each text; of these sets, the one stays whose
    log-likelihood, less ``penalty`` for each language beyond the first, is highest.
    """
    count = len(words)
    sizes = np.bincount(owner, minlength=texts)
    full = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[full]
    likelihood = np.exp(words - words.max(axis=0)) + np.float32(1e-30)

    def total(values: np.ndarray) -> np.ndarray:
        out = np.zeros((*values.shape[:-1], texts), np.float32)
        out[..., full] = np.add.reduceat(values, starts, axis=-1)
        return out

    def fit(shares: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(times):
            dealt = likelihood * np.repeat(shares, sizes, axis=1)
            shares = total(dealt / np.maximum(dealt.sum(axis=0), np.float32(1e-37))) / np.maximum(sizes, 1).astype(np.float32)
        return shares, total(np.log(np.maximum((likelihood * np.repeat(shares, sizes, axis=1)).sum(axis=0), np.float32(1e-37))))

    everything, best = fit(np.full((count, texts), 1 / count, np.float32), rounds)
    shares, best = everything, best - penalty * (count - 1)
    rank = np.argsort(np.argsort(-everything, axis=0, kind="stable"), axis=0, kind="stable")
    for size in range(1, count):
        start = np.where(rank < size, np.maximum(everything, np.float32(1e-6)), np.float32(0))
        # The shares of one language need no fitting.
        found, value = fit(start / start.sum(axis=0), rounds if size > 1 else 0)
        value = value - penalty * (size - 1)
        shares, best = np.where(value >= best, found, shares), np.maximum(value, best)
    return shares


def has_letters(text_column: str) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def predict_languages(
    docs: DataFrame,
    model: tuple[list[str], np.ndarray],
    text_column: str = "text",
    *,
    keep: list[str] | None = None,
    rows: int = 256,
) -> DataFrame:
    """``docs`` (its columns ``keep``, else all) in a struct column ``doc``, with ``lang_pred`` and ``score``.

    ``lang_pred`` is the language with the largest share of the text and
    ``score`` that share. A text that is null or has no letters gets ``und``
    and 0, as does every text if nothing was learned.
    """
    languages, table = model
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))
    letters = has_letters(text_column) & F.lit(bool(languages))
    known = docs.select(F.struct(*(keep or ["*"])).alias("doc"), F.when(letters, F.col(text_column).cast("binary")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, rows) for i in range(0, whole.num_rows, rows)):
                texts = batch.column(1).to_pylist()
                places, word, owner = trigrams([t or b"" for t in texts])
                names, scores = ["und"] * len(texts), np.zeros(len(texts))
                if len(owner):
                    starts = np.flatnonzero(np.diff(word, prepend=-1))
                    shares = mixtures(np.add.reduceat(shared.value[:, places], starts, axis=1), owner, len(texts))
                    scores = np.where([t is not None for t in texts], shares.max(axis=0), 0)
                    names = [languages[i] if t is not None else "und" for i, t in zip(shares.argmax(axis=0), texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names), pa.array(np.clip(scores, 0, 1), pa.float64())],
                    ["doc", "lang_pred", "score"],
                )

    schema = known.select("doc", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return known.mapInArrow(run, schema)
