"""Token ids of whole texts, as the tokenizers library gives them."""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

# White space that more white space or the end follows, where a cut may change the tokens.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_LOOSE_SPACE = rf"{_SPACE}(?:{_SPACE}|\z)"
# Letters and the marks after them, which a tokenizer cuts apart. An apostrophe may begin a contraction.
_LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> str:
    """The letter that byte-level tokenizers write for each byte; a line break stays, to part words."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join("\n" if b == 10 and next(others) else chr(b if b in shown else next(others)) for b in range(256))


_BYTE_LETTERS = _byte_letters()


def _led(word: str) -> str:
    """The word with the white space before it."""
    return word if word[0] == "\n" else " " + word


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The named file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer cuts a text before every single space or line break that
    a visible character follows, and never merges over a cut. The ids of a
    text are therefore those of its words, each with the white space before
    it, one after another, and the ids of a word can be kept. Texts with runs
    of white space or special tokens, where this does not hold, are given to
    the tokenizer whole.

    Texts are split and put together again as Arrow columns, so that Python
    handles a word once for all texts of a call. Give many texts at a time.

    ``limit`` bounds the words kept; when it is reached they are dropped and
    gathered anew, which changes only the time taken.
    """

    def __init__(self, definition: str, limit: int = 500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([_LOOSE_SPACE, *added])
        vocabulary = self._tokenizer.get_vocab()
        self._leads = np.zeros(max(vocabulary.values()) + 1, bool)
        self._leads[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True
        # Where marks are cut from the letters before them, the ids of both can be kept apart,
        # and letters need no search for cuts: the second tokenizer is given one such word a line.
        cut = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a,.")
        self._marks_apart = self._tokenizer.normalizer is None and [part for part, _ in cut] == ["Ġa", ",."]
        self._by_line = Tokenizer.from_str(definition)
        self._by_line.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self._known: dict[str, bytes] = {"": b""}
        self._first: dict[str, bytes] = {"": b""}
        self._limit = limit

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _start(self, text: str) -> bytes:
        """The ids of a word without white space before it."""
        if text not in self._first:
            self._first[text] = self._ids(text)
        return self._first[text]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; those that differ only in the marks at their end share the ids of their letters."""
        parts = [p for p in map(_LETTERS_AND_MARKS.fullmatch, words) if p] if self._marks_apart else []
        plain = {p[1] for p in parts}.difference(self._known)
        if plain:
            lines = codecs.charmap_decode((" " + "\n ".join(plain)).encode(), "strict", _BYTE_LETTERS)[0]
            self._keep(list(plain), self._by_line, lines)
        self._known.update((p[0], self._known[p[1]] + self._start(p[2])) for p in parts if p[2])
        others = [w for w in words if w not in self._known]
        if others:
            self._keep(others, self._tokenizer, "".join(map(_led, others)))

    def _keep(self, words: list[str], tokenizer: Tokenizer, text: str) -> None:
        """Encode words in one call; the tokens that begin with white space mark where each begins."""
        data = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(self._leads[data])
        if len(starts) != len(words):
            self._known.update((w, self._ids(_led(w))) for w in words)
            return
        cuts, data = [*(starts * 4).tolist(), data.nbytes], data.tobytes()
        self._known.update(zip(words, map(data.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: Iterable[str] | pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        if len(self._known) + len(self._first) > self._limit:
            self._known = {"": b""}
            self._first = {"": b""}
        whole = pc.match_substring_regex(texts, self._whole)
        split = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n"), " ")
        begins = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        places = words.indices.to_numpy().astype(np.int64)
        # The first word of a text has no white space before it; a text that is not split takes its place.
        starts = map(self._start, words.dictionary.take(pa.array(places[begins[:-1]])).to_pylist())
        starts = [self._ids(t.as_py()) if w else s for t, w, s in zip(texts, whole.to_pylist(), starts)]
        places[begins[:-1]] = len(words.dictionary) + np.arange(len(texts))
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self._known]
        if new:
            self._learn(new)
        ids = pa.array([*map(self._known.__getitem__, distinct), *starts], pa.large_binary()).take(pa.array(places))
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[begins].tolist()
        data = memoryview(data or b"")
        return [data[a:b].tobytes() for a, b in zip(ends, ends[1:])]


class PerWorker:
    """An object that every Python worker makes once and keeps for its later tasks.

    It is held in a broadcast value, which a worker loads once.
    """

    def __init__(self, spark: SparkSession, make: Callable[[], object]):
        self._held, self._make = spark.sparkContext.broadcast({}), make

    def get(self):
        held = self._held.value
        if not held:
            held["made"] = self._make()
        return held["made"]


def read_definition(path: str) -> str:
    """The tokenizer's definition, read where the job is planned and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()
