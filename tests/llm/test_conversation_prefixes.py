"""The trie of conversations against one built turn by turn. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from recordflow.llm.conversation_prefixes import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append(
            (min(inside), len(node), parent, len(inside), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(out, key=str)


def found(df) -> list[tuple]:
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(2)
    said = [("user", "a b"), ("assistant", "a b"), ("user", "c  d\te"), ("", ""), ("user", "")]
    out = {i: [rng.choice(said) for _ in range(rng.randrange(1, 5))] for i in range(0, 120, 3)}
    long = [("user", f"w{i} x") for i in range(40)]
    return out | {i: long[:] for i in range(200, 212)} | {300: [*long, ("user", "more")], 301: long[:20], -5: long[:20]}


@pytest.mark.parametrize("limit", [1, 30, 100_000])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, talks, limit):
    """Whether every container bursts, some do or none does; also with conversations without turns."""
    rows = [(c, 2 * t if t else None, r or None, x or None) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in [*talks, 0, 500, 501, 500, None]], "conv_id long")
    df = prefix_trie(spark.createDataFrame(rows, SCHEMA), everyone, limit=limit)
    assert found(df) == brute({500: [], 501: []} | talks)


def test_slices_of_long_conversations_are_joined(spark, monkeypatch, talks):
    monkeypatch.setattr("recordflow.llm.conversation_prefixes._SLICE", 7)
    rows = [(c, t, r, x, None) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    df = prefix_trie(spark.createDataFrame(rows, SCHEMA + ", depth string"), limit=30)
    assert found(df) == brute(talks)


def test_no_conversations(spark):
    turns = spark.createDataFrame([(None, 1, "user", "in no conversation")], SCHEMA)
    assert prefix_trie(turns).collect() == [] == prefix_trie(turns.limit(0)).collect()


def test_turns_with_one_number_have_one_order(spark):
    rows = [(c, 1, "user", t) for c, texts in enumerate(["ab", "ba"]) for t in texts]
    assert [r["n_convs"] for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()] == [2, 2, 2]
