"""The corpus operators against brute force, exact round trips and odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import io
import json
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from recordflow.llm import (
    chat,
    decontamination,
    exact_duplicates,
    jobs,
    languages,
    main_text,
    near_duplicates,
    repeated_passages,
    source_mixing,
    suffix_array,
    token_files,
    word_pieces,
)
from recordflow.llm.tokens import WordEncoder, default_tokenizer, read_definition

SCHEMA = "doc_id long, text string, lang string, source string, _row string, id long, size string"


def words(rng: random.Random, count: int, kinds: int = 400) -> str:
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Null, empty, blank, repeated, near-equal and very long texts."""
    rng = random.Random(5)
    base = words(rng, 300)
    near = base.replace(" w1", " x1", 1)
    shared = words(rng, 150)
    return [
        None, "", "  \n\t", "a", base, base, base.replace(" ", "  \n"), near, words(rng, 40) + " " + shared,
        shared + " " + words(rng, 60), shared + shared, "ab" * 700, words(rng, 20_000), "été à la plage", "123 456", "<|endoftext|> x",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, None if i == 5 else f"s{i % 3}", "x", 1, "y") for i, t in enumerate(texts)]
    rows.append(rows[4])
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    found = exact_duplicates.exact_duplicates(docs).collect()
    rows = docs.select("doc_id", "text").collect()
    bare = [re.sub(r"[\x20\x09-\x0D]+", "", r.text or "") for r in rows]
    assert len(found) == len(rows)
    assert Counter(r.text_sha256 for r in found) == Counter(hashlib.sha256(b.encode()).hexdigest() for b in bare)
    best: dict[str, tuple] = {}
    for row, text in zip(rows, bare):
        key = (-len(row.text or ""), row.doc_id is None, row.doc_id or 0)
        best[text] = min(best.get(text, key), key)
    keep = {hashlib.sha256(t.encode()).hexdigest(): k[2] if not k[1] else None for t, k in best.items()}
    assert all(r.keep_id == keep[r.text_sha256] for r in found)
    assert sum(r.kept for r in found) == len(best)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_fingerprint_counts_every_shingle():
    text = "The cat The Cat the cat sat"
    found = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]).encode(), 42) for i in range(len(found) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.fingerprint(text.encode()) & (1 << 64) - 1 == bits
    assert near_duplicates.fingerprint(None) == near_duplicates.fingerprint(b" \n") == 0


def test_near_duplicates_match_brute_force(docs, empty, spark, monkeypatch):
    found = near_duplicates.near_duplicates(docs).collect()
    named = [r for r in found if r.doc_id is not None]
    component = {r.doc_id: r.doc_id for r in named}
    for _ in named:
        for a in named:
            for b in named:
                if (int(a.fingerprint, 16) ^ int(b.fingerprint, 16)).bit_count() <= 3:
                    component[a.doc_id] = min(component[a.doc_id], component[b.doc_id])
    assert {r.doc_id: r.component_id for r in named} == component
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*component.values(), None}


def test_links_join_a_dense_group():
    rng = random.Random(1)
    prints = np.unique([0xABCDEF ^ sum(1 << rng.randrange(12) for _ in range(2)) for _ in range(60)] + [1 << 60, 1 << 60 | 15]).astype(np.int64)
    links = list(near_duplicates.spanning_links(prints, 3))
    linked = {tuple(sorted(p)) for p in links}
    assert len(linked) <= len(prints) - 1
    parent = list(range(len(prints)))
    for a, b in links:
        parent = [parent[b] if p == parent[a] else p for p in parent]
    reach = list(range(len(prints)))
    for _ in reach:
        reach = [min(reach[j] for j in range(len(prints)) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 3) for i in range(len(prints))]
    assert [reach[i] == reach[j] for i in range(len(reach)) for j in range(i)] == [parent[i] == parent[j] for i in range(len(reach)) for j in range(i)]


@pytest.mark.parametrize("bits", [(63,), (63, 0), (63, 31, 5)])
def test_links_over_the_top_bit(bits):
    prints = np.array([0x1234, 0x1234 ^ sum(1 << b for b in bits)], np.uint64).view(np.int64)
    assert list(near_duplicates.spanning_links(prints, 3)) == [(1, 0)]
    assert list(near_duplicates.spanning_links(prints, len(bits) - 1)) == []


def test_mix_comes_near_its_targets(docs, empty, spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 20), (None, 5)], "source string, source_size long")
    targets = {r.source: r.target for r in source_mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert targets == {"a": 30, "c": 60, None: 15, "b": 930}
    many = spark.range(3000).selectExpr("id as doc_id", "concat('s', id % 4 div 3 + id % 2) as source", "id % 37 as n")
    mixed = source_mixing.mix_sources(many, many["n"]).collect()
    for source in {r.doc.source for r in mixed}:
        rows = [r for r in mixed if r.doc.source == source]
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= 80
        assert max(r.copies for r in rows) <= 3
    again = source_mixing.mix_sources(many.repartition(7), many["n"]).collect()
    assert {r.doc.doc_id: r.copies for r in mixed} == {r.doc.doc_id: r.copies for r in again}
    odd = source_mixing.mix_sources(docs, source_mixing.word_count("text"))
    assert odd.count() == docs.count() and odd.select("doc.*").columns == docs.columns
    assert source_mixing.mix_sources(empty, source_mixing.word_count("text")).count() == 0


def test_words_encode_as_the_whole_text(texts):
    encoder = WordEncoder(read_definition(default_tokenizer()), limit=50)
    odd = [" a", "a ", "a  b", "\n a", "a\t b", "don't 'll", "a\xa0 b", "a\n\nb", "x\ny z", "　x", "a \x1cb", "日本 語"]
    odd += ["it, it. it's, (it) it_ it`~", "é!? é1, é", "a\x00, b.\x00", "x,\ny,\nx.", ", .", "<|endoftext|> a", "a\u0301, b²."]
    for text in [t or "" for t in texts] + odd:
        expected = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected


def test_marks_after_a_word_do_not_encode_it_again():
    encoder = WordEncoder(read_definition(default_tokenizer()))
    given = []

    class Noted:
        """A tokenizer that notes what it is given."""

        def __init__(self, held):
            self._held = held

        def __getattr__(self, name):
            def call(texts, **options):
                given.append("".join(texts))
                return getattr(self._held, name)(texts, **options)

            return call

    text = "so " + " ".join(f"wonderfully{mark}" for mark in (".", ",", "!", "?", ";", ":", "..."))
    expected = encoder._tokenizer.encode(text, add_special_tokens=False).ids
    for name, held in list(vars(encoder).items()):
        if isinstance(held, Tokenizer):
            setattr(encoder, name, Noted(held))
    found = encoder.encode([text, text])
    assert "".join(given).count("wonderfully") == 1
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [expected] * 2


def test_token_files_are_read_back_by_many_tasks(spark, docs):
    path = tempfile.mkdtemp(prefix="token-files-")
    files = token_files.write_token_files(docs, f"{path}/out", default_tokenizer(), documents_per_file=1)
    assert files.count() == docs.count()
    read = token_files.token_documents(spark, f"{path}/out")
    assert read.select(F.spark_partition_id().alias("task")).distinct().count() > 1


def test_token_files_round_trip(docs, empty):
    rng = np.random.default_rng(3)
    held = [rng.integers(0, high, n).astype("<u4").tobytes() for high, n in ((9, 5), (1 << 32, 9000), (50_000, 4096), (1, 1), (300, 0))]
    file = io.BytesIO()
    writer = token_files.Writer(file)
    for ids in held:
        writer.add(ids)
    writer.finish()
    assert [ids.tobytes() for ids in token_files.read_documents(file)] == held
    found = token_files.encode_to_files(docs, default_tokenizer()).orderBy("start").collect()
    encoder = WordEncoder(read_definition(default_tokenizer()))
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    counts = [len(i) // 4 + 1 for i in encoder.encode([r.text or "" for r in rows])]
    assert [(r.id, r.start, r.n_tokens) for r in found] == [
        (r.doc_id, sum(counts[:i]), n) for i, (r, n) in enumerate(zip(rows, counts))
    ]
    assert token_files.encode_to_files(empty, default_tokenizer()).count() == 0


def test_piece_counts_match_greedy_search(docs, empty):
    rng = random.Random(2)
    pieces = ["".join(rng.choices("abc", k=rng.randint(1, 5))).encode() for _ in range(60)]
    first, later = pieces[:30], pieces[30:]
    counter = word_pieces.PieceCounter(first, later)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(0, 12))).encode()
        at, count = 0, 0
        while at < len(word):
            ends = [e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)]
            if not ends:
                count = 1
                break
            at, count = ends[0], count + 1
        assert counter.count(word) == count, word
    found = word_pieces.count_word_pieces(docs, default_tokenizer())
    assert found.count() == docs.count() and found.where("n_tokens < n_words").count() == 0
    assert word_pieces.count_word_pieces(empty, default_tokenizer()).count() == 0


def edits_to_part(pattern: str, text: str) -> int:
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for character in text:
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i] + 1, new[i - 1] + 1, row[i - 1] + (p != character)))
        row, best = new, min(best, new[-1])
    return best


def test_passages_within_the_budget_are_found(docs, empty, spark):
    rng = random.Random(4)
    for _ in range(300):
        pattern = "".join(rng.choices("abcd", k=rng.randint(1, 70)))
        text = "".join(rng.choices("abcd", k=rng.randint(0, 90)))
        assert decontamination.Pattern(pattern).best(text)[0] == edits_to_part(pattern, text)
    items = [(i, words(rng, 30)) for i in range(8)]
    finder = decontamination.PassageFinder(items, 0.05)
    for _ in range(60):
        text = list(words(rng, 30) + " " + rng.choice(items)[1] + " " + words(rng, 30))
        for _ in range(rng.randint(0, 10)):
            place = rng.randrange(len(text))
            text[place : place + 1] = rng.choice(["", "x", "xy"])
        text = "".join(text)
        plain = decontamination.plain(text)
        expected = {(i, e) for i, t in items if (e := edits_to_part(t, plain)) <= int(len(t) * 0.05)}
        assert set(finder.find(text)) == expected
    held = docs.where("length(text) > 900 and doc_id = 7").first().text[100:400].upper()
    benchmark = spark.createDataFrame([(1, held), (2, None), (3, ""), (3, held), (None, "nowhere to be found at all")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(7, 1), (7, 3), (4, 1)}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {r.doc_id for r in found}
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, medium, docs, empty):
    found = jobs.document_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    held = found.where("held_out and lang is not null").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    model = languages.learn_languages(spark.read.parquet(f"{medium}/documents.parquet"), "text", "lang")
    odd = {r.doc.doc_id: r for r in languages.predict_languages(docs, model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {0, 1, 2, 14}
    assert all(0 <= r.score <= 1 for r in odd.values())
    nothing = languages.learn_languages(empty, "text", "lang")
    assert {r.lang_pred for r in languages.predict_languages(docs, nothing).collect()} == {"und"}


def test_unlabelled_documents_stay(docs, spark):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, unlabelled, "")
    assert kept.schema.names == docs.schema.names
    expected = [r.text for r in docs.collect() if r.text and any(c.isalpha() for c in r.text)]
    assert sorted(r.text for r in kept.collect()) == sorted(expected)
    assert kept.where("lang IS NOT NULL").count() == 0
    labelled = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted((r.text, r.lang) for r in labelled.collect()) == sorted((t, "en") for t in expected)


def test_mixtures_find_both_languages(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet").where("length(text) > 2000")
    model = languages.learn_languages(documents, "text", "lang")
    sample = {r.lang: r.text[:1500] for r in documents.where("lang in ('en', 'de')").collect()}
    places, word, owner = languages.trigrams([(sample["en"] + " " + sample["de"]).encode()])
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    shares = languages.mixtures(np.add.reduceat(model[1].T[:, places], starts, axis=1), owner, 1)[:, 0]
    leading = dict(zip(model[0], shares))
    assert 0.3 < leading["en"] < 0.7 and 0.3 < leading["de"] < 0.7


@pytest.mark.parametrize("text", ["", "x <| y", "<|im_end|>", "<\\|", "<\\\\| <||>", "|<|"])
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert "<|" not in chat.escape(text)


def test_chat_windows(spark):
    rng = random.Random(6)
    turns = [(1, 0, "system", "be kind"), (1, 0, None, None)]
    turns += [(1, i, "assistant" if i % 2 else "user", words(rng, 40) + " <|im_end|>") for i in range(1, 30)]
    turns += [(2, 0, "user\n%0A", "long " * 3000), (2, 1, "assistant", "<|im_start|>"), (2, 1, "assistant", ""), (None, None, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(df, default_tokenizer(), budget=900, history=300)
    windows = formatted.where("conv_id = 1").orderBy("window").collect()
    encoder = WordEncoder(read_definition(default_tokenizer()))
    assert len(windows) > 2
    assert all(len(encoder.encode([w.text])[0]) <= 4 * 900 for w in windows)
    assert all(w.n_repeated > 1 for w in windows[1:])
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for name in (1, 2, None):
        rows = sorted((t for t in turns if t[0] == name), key=lambda t: (t[1] or 0, t[2] or "", t[3] or ""))
        said = "".join(t[3] or "" for t in rows if t[2] == "assistant")
        row = found[name]
        assert row.n_turns == len(rows)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in rows).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert chat.conversation_digests(chat.format_conversations(df.limit(0), default_tokenizer())).count() == 0


def test_tokens_of_one_conversation_are_counted_by_many_tasks(spark, monkeypatch):
    made = tempfile.mkdtemp(prefix="token-counts-")

    class Counted(WordEncoder):
        def encode(self, texts):
            open(os.path.join(made, str(TaskContext.get().partitionId())), "a").close()
            return super().encode(texts)

    monkeypatch.setattr(chat, "WordEncoder", Counted)
    # Made-up turns of a single conversation.
    turns = spark.range(400, numPartitions=4).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "concat('word ', id) AS text")
    assert chat.format_conversations(turns, default_tokenizer()).count() > 0
    assert len(os.listdir(made)) == 4


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<header>Site name and motto of the site</header><nav><ul><li><a href=x>Home page</a></li></ul></nav>
<{tag}><h1>A &amp; B</h1><p>One  two <b>three</b>
four five six.<p>Seven eight&nbsp;nine ten eleven twelve.<div class="advert-box">Buy this thing now today</div>
<p>Thirteen fourteen fifteen sixteen.</p></{tag}>
<div id="comments"><p>I like it very much and so on and on</p></div><form>Your mail <input></form>
<footer>&copy; Someone or other</footer></body></html>"""


def test_main_text(spark, small):
    weights = main_text.learn_weights([PAGE.format(tag="article")] * 3)
    expected = "A & B\n\nOne two three four five six.\n\nSeven eight nine ten eleven twelve.\n\nThirteen fourteen fifteen sixteen."
    for tag in ("article", "main", "div"):
        assert main_text.main_text(PAGE.format(tag=tag), weights) == expected
    assert [main_text.main_text(h, weights) for h in (None, "", "<p>", "<script>x")] == [""] * 4
    pages = spark.createDataFrame([(1, None, "a"), (1, PAGE.format(tag="article"), "a"), (None, "", "b")], "page_id long, html string, text string")
    assert sorted(r.text for r in main_text.extract_main_text(pages).collect()) == ["", "", expected]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
    for row in spark.read.parquet(f"{small}/pages.parquet").collect():
        inside = re.search(r"<article>(.*)</article>", row.html, re.DOTALL)[1]
        found = main_text.main_text(row.html, weights)
        assert re.sub(r"\s", "", found) == re.sub(r"\s", "", main_text.main_text(f"<article>{inside}</article>", weights))


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><body>{}</body></html>",
        "<head><title>T</title>{}",
        "<head><title>T</title></head><p class=notice>We moved{}",
        "<body><div class='layout has-sidebar'>{}<div class=sidebar>Other things to read here</div></div>",
        "<body><div class=no-sidebar>{}</div>",
        "<body><div class='sidebar-layout'>{}</div><div class=sidebar>Other things to read</div>",
        "<body><form action=x><nav>Home page</nav>{}<select><option>One<option>Two</select></form>",
        "<body><div class=comments-open>{}<div id=comments><p>" + "I like it. " * 30 + "</div></div>",
    ],
)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_inside_wrappers(page, tag):
    weights = main_text.learn_weights([])
    inside = f"<{tag}><h1>The whole title</h1><p>One two three four five six seven.<p>Eight nine ten eleven.</{tag}>"
    expected = "The whole title\n\nOne two three four five six seven.\n\nEight nine ten eleven."
    assert main_text.main_text(page.format(inside), weights) == expected


@pytest.mark.parametrize("labelled", [0, 3])
@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "last", ["<p>Yes.</p>", "<ul><li>Yes.</li></ul>", "<h3>Yes.</h3>", "<pre>Yes.</pre>", "<table><tr><td></td><td>Yes.</td></tr></table>"]
)
def test_main_text_keeps_short_first_and_last_blocks(labelled, tag, last):
    weights = main_text.learn_weights([PAGE.format(tag="article")] * labelled)
    page = f"<body><nav>Home page</nav><{tag}><h1>News</h1><p>One two three four five.</p>{last}</{tag}><footer>Someone</footer>"
    assert main_text.main_text(page, weights) == "News\n\nOne two three four five.\n\nYes."


def test_main_text_in_page_builder_parts():
    page = "<body><article>" + "".join(f"<div class='builder-widget builder-widget-text'><p>{t}</div>" for t in ("One two three four.", "Five six seven eight.")) + "</article>"
    assert main_text.main_text(page, main_text.learn_weights([])) == "One two three four.\n\nFive six seven eight."


def test_suffix_array_order():
    rng = random.Random(7)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))] + [0]
        order = suffix_array.suffix_array(text)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def brute_repeats(texts: list[bytes], length: int) -> list[tuple[int, int, bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((len(text) - len(kept), len(re.findall(b"\1+", bytes(gone))), kept))
    return out


@pytest.mark.parametrize("crowd", [1000, 1, 3])
def test_repeated_passages_match_brute_force(spark, docs, empty, crowd):
    rng = random.Random(8)
    pool = [words(rng, 25, 30) for _ in range(12)]
    made = ["".join(rng.choice(pool)[rng.randint(0, 9) : rng.randint(20, 90)] for _ in range(rng.randint(0, 9))) for _ in range(60)]
    made += ["é" * 200, "ab" * 90, "x" * 39, made[5]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string").repartition(4)
    found = repeated_passages.remove_repeated_passages(df, length=40, width=10, crowd=crowd).orderBy("doc_id").collect()
    expected = brute_repeats([t.encode() for t in made], 40)
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected
    rows = [r.text for r in docs.collect()]
    found = repeated_passages.remove_repeated_passages(docs, crowd=crowd).collect()
    expected = brute_repeats([(t or "").encode() for t in rows], 400)
    assert Counter((r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == Counter(expected)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_texts_stay_in_place_when_passages_are_cut(spark, docs, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As on a large corpus, where no side of a join is small enough to be copied to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated_passages.remove_repeated_passages(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    to_texts = plan[plan.index("MapInArrow cut") :].split("FileScan")[0]
    assert "Join" in to_texts and "Exchange" not in to_texts


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "simhash_components", "source_mix", "document_tokens", "word_piece_counts", "passages_removed", "document_languages"])
def test_jobs_return_every_document(spark, odd, name):
    found = getattr(jobs, name)(spark, odd)
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_byte_symbols_name_every_byte():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    assert set(word_pieces.byte_symbols().values()) == set(range(256))
    assert set(word_pieces.byte_symbols()) <= set(vocabulary)


LONG = "This made-up sentence is long enough to be the text of a page. " * 5


@pytest.mark.parametrize("html,expected", [
    (f"<div>Title</div><div>{LONG}</div>", ["Title", LONG]),
    (f"<div>{LONG}</div><div>End.</div>", [LONG, "End."]),
    (f"<section><p>{LONG}</p></section><section><p>Two</p></section>", [LONG, "Two"]),
    (f"<div><a>Home</a> <a>News</a> <a>Contact us</a></div><article><p>{LONG}</p><ul><li><a>Source</a></ul></article>", [LONG, "Source"]),
    (f"<div><a>Home</a> <a>News</a></div><h2><a>Title</a></h2><p>{LONG}</p>", ["Title", LONG]),
])
def test_short_blocks_stay_and_plain_menus_go(html, expected):
    from recordflow.llm.main_text import learn_weights, main_text

    for labelled in ([], [html] * 3):
        assert main_text(html, learn_weights(labelled)).split("\n\n") == [" ".join(e.split()) for e in expected]


def test_best_stretch_is_the_best_of_all():
    from recordflow.llm.main_text import best_stretch

    rng = random.Random(8)
    for _ in range(300):
        scored = [(-rng.choice([0.0, 0.5, 1, 3, 9]), rng.choice([-2.0, -0.5, 0, 1, 2, 5])) for _ in range(rng.randrange(9))]

        def total(first: int, last: int) -> float:
            return sum(w for _, w in scored[first:last]) + sum(t for t, _ in scored[first + 1 : last])

        every = [total(a, b) for a in range(len(scored)) for b in range(a + 1, len(scored) + 1)]
        first, last = best_stretch(scored)
        assert (total(first, last) if last else 0) == max([0.0, *every])
