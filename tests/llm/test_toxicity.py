"""Toxicity scores on held-out texts. All texts and insults are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recordflow.llm import toxicity

INSULTS = ["blorkhead", "snivelgrub", "dreckwitz"]


def text(rng: random.Random, toxic: int, words: int) -> str:
    found = ["".join(rng.choices(["ba", "lo", "mi", "re", "tu", "ka"], k=rng.randrange(1, 4))) for _ in range(words)]
    if toxic:
        found[rng.randrange(words)] = rng.choice(INSULTS)
    return " ".join(found)


def labelled(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    return [(i, text(rng, i % 2, rng.randrange(5, 120)), i % 2) for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    odd = [(900, None, 1), (901, "blorkhead", None), (902, "", 0)]
    rows = [(i, text, "x", 0.0) for i, text, _ in labelled(1, 400) + odd + [(None, "blorkhead", 0)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, label double")
    marks = [(i, toxic) for i, _, toxic in labelled(1, 400) + odd + [(None, "", 0), (5000, "", 1)]]
    return toxicity.learn_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))


def test_held_out_texts_are_told_apart(spark, model):
    rows = labelled(2, 300)
    df = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), model, keep=["doc_id", "toxic"])
    right = [r["doc"]["toxic"] == r["predicted"] == (r["score"] >= 0.5) for r in df.collect()]
    assert len(right) == 300 and np.mean(right) > 0.97


def test_unseen_misspellings_and_long_texts_are_found(model):
    scorer = toxicity.Scorer(model)
    rng = random.Random(4)
    clean = text(rng, 0, 3000)
    assert scorer.score(clean) < 0.5
    for insult in ("blorkheadd", "snivelgrubb", "Dreckwitzz"):
        assert scorer.score(f"{clean} {insult} {clean}") > 0.5


def test_blocks_and_forgotten_words_do_not_change_scores(model):
    sentence = text(random.Random(6), 1, 500)
    whole = toxicity.Scorer(model).score(sentence)
    assert toxicity.Scorer(model, limit=10).score(sentence, block=3) == pytest.approx(whole, abs=1e-12)


def test_odd_rows_are_scored(spark, model):
    texts = [None, "", " \n", "12 %", "ba" * 100_000, "ба ба", "x", "x"]
    rows = [(None, t, "a", 2.0) for t in texts]
    df = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, doc string, score double"), model)
    found = df.collect()
    assert len(found) == len(texts) and all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if not r["doc"]["text"] or r["doc"]["text"] in (" \n", "12 %")}) == 1
    assert {r["doc"]["score"] for r in found} == {2.0}


def test_one_label_or_none(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, empty)).collect() == []
    for labels, expected in (([], 0), ([0, 0], 0), ([1], 1)):
        learned = toxicity.train(["a word"] * len(labels), labels)
        assert round(toxicity.Scorer(learned).score("any text")) == expected
