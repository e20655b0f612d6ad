"""Words one letter apart against a brute-force search. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from recordflow.llm.spelling_variants import count_words, near_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(words: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), words[w], len(near[w]), form[w] and words[form[w]]) for w in words}


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


@pytest.fixture(scope="module")
def misspelled() -> dict[str, int]:
    """Made-up words with chains of ever rarer spellings; letters at either end, repeated letters and ties."""
    rng = random.Random(3)
    words = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdeé", k=rng.randrange(7, 12)))
        for step in range(4):
            words[word] = rng.choice([1, 2, 3]) * 10 ** (4 - step)
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + rng.choice("abcÿ") * (kind > 0) + word[at + (kind < 2) :]
    return {w: n for w, n in words.items() if len(w) >= 7} | {"a" * 7: 40, "a" * 8: 4, "b" * 300: 30, "b" * 299: 3}


def test_variants_equal_a_brute_force_search(spark, misspelled):
    df = spark.createDataFrame(list(misspelled.items()), "word string, n long")
    expected = brute(misspelled)
    assert any(e[0] and e[0] != e[1] for e in expected.values())
    assert found(spelling_variants(df)) == expected


def test_each_pair_is_found_both_ways_once(spark, misspelled):
    df = spark.createDataFrame(list(misspelled.items()), "word string, n long")
    pairs = Counter((r["word"], r["near"]) for r in near_words(df).collect())
    assert pairs == Counter((a, b) for a in misspelled for b in misspelled if one_apart(a, b))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_in_whole_texts(spark):
    """Only A-Z are lower-cased, and other columns do not matter."""
    texts = [None, "", "Lettres LETTRES, lettres;short", "Éclairs éclairs éclairs", "x" * 70 + " " + "x" * 70, "1234567 1234567"]
    rows = [(t, 1, None) for t in texts]
    counts = {r["word"]: r["n"] for r in count_words(spark.createDataFrame(rows, "text string, n long, word string")).collect()}
    every = Counter(
        re.sub("[A-Z]", lambda m: m.group().lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or "")
    )
    assert counts == {w: n for w, n in every.items() if n > 1} == {"lettres": 3, "éclairs": 2, "x" * 70: 2}
