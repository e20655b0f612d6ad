"""Conversations as training texts: windows of whole turns within a token budget."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from recordflow.llm.tokens import PerWorker, WordEncoder, read_definition

# The control strings of the template.
START, END = "<|im_start|>", "<|im_end|>"

_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: one more backslash between every ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _head(role: str | None) -> str:
    """A role on one line; null is empty."""
    return escape(role or "").replace("%", "%25").replace("\n", "%0A")


def _role(head: str) -> str:
    return unescape(head.replace("%0A", "\n").replace("%25", "%"))


def format_turn(role: str | None, text: str | None) -> tuple[str, tuple[int, int]]:
    """A formatted turn, and where its text begins and ends in it."""
    lead, inside = f"{START}{_head(role)}\n", escape(text or "")
    return f"{lead}{inside}{END}\n", (len(lead), len(lead) + len(inside))


class Turn:
    """One formatted turn, with the range of its text inside and its size in tokens."""

    __slots__ = ("role", "formatted", "text", "tokens")

    def __init__(self, role: str | None, text: str | None, tokens: int):
        self.role, self.tokens = role, tokens
        self.formatted, self.text = format_turn(role, text)


def windows(turns: Iterator[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Cut a conversation into (turns, how many of them repeat earlier ones).

    ``sums`` are the prefix sums of the turns' tokens. A window takes turns
    for as long as their part of the sum fits the budget; the next one
    repeats the system turn, if the conversation begins with one, and the
    last turns whose part of the sum is within ``history``. History gives
    way where the next turn would not fit otherwise. A turn that is too long
    by itself makes a window of its own, whole. Only the turns of one window
    are held at a time.
    """
    system: list[Turn] = []
    held: list[Turn] = []
    sums, repeated = [0], 0
    for turn in turns:
        if sums[-1] + turn.tokens > budget and len(held) > repeated:
            yield held, repeated
            room = min(history, budget - turn.tokens - sum(t.tokens for t in system))
            first = next((i for i in range(len(system), len(held)) if sums[-1] - sums[i] <= room), len(held))
            held = system + held[first:]
            repeated = len(held)
            sums = [0]
            for t in held:
                sums.append(sums[-1] + t.tokens)
        elif not held and turn.role == "system":
            system = [turn]
        held = [*held, turn]
        sums.append(sums[-1] + turn.tokens)
    if len(held) > repeated:
        yield held, repeated


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """(identifier, rows) of each run of rows with one identifier; rows are read as they are asked for."""
    rows = (row for batch in batches for i in range(0, batch.num_rows, 256) for row in batch.slice(i, 256).to_pylist())
    row = next(rows, None)

    def run(name) -> Iterator[dict]:
        nonlocal row
        while row is not None and row["conv_id"] == name:
            yield row
            row = next(rows, None)

    while row is not None:
        found = run(row["conv_id"])
        yield row["conv_id"], found
        for _ in found:
            pass


def _grouped(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(
    turns: DataFrame, tokenizer: str, *, budget: int = 4096, history: int = 1024
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as windows of at most ``budget`` tokens.

    Rows follow each other by turn, then role and text, so that repeated turns
    have one order; null roles and texts are empty. Returns a row per window:
    ``conv_id``, ``window`` from 0, ``n_repeated`` (turns at its beginning
    that an earlier window had), ``text``, and ``loss_spans``: begin and end,
    in code points, of the assistant texts to learn. An assistant text is learned
    only in the window where it is new. Rows without conv_id form one conversation.

    Tokens are counted wherever a turn is stored, so that all tasks share a long
    conversation. Its windows are then cut by one task, which reads it as a
    stream and holds a single window: its length adds time, not memory.
    """
    definition = read_definition(tokenizer)
    encoder = PerWorker(turns.sparkSession, lambda: WordEncoder(definition))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                formatted = [format_turn(r["role"], r["text"])[0] for r in batch.select(["role", "text"]).to_pylist()]
                tokens = pa.array([len(ids) // 4 for ids in encoder.get().encode(formatted)], pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens], batch.schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for name, rows in _conversations(batches):
            parts = windows((Turn(r["role"], r["text"], r["tokens"]) for r in rows), budget, history)
            for number, (held, repeated) in enumerate(parts):
                spans, at = [], 0
                for place, turn in enumerate(held):
                    if place >= repeated and turn.role == "assistant":
                        spans.append([at + turn.text[0], at + turn.text[1]])
                    at += len(turn.formatted)
                text = "".join(t.formatted for t in held)
                out.append(
                    {"conv_id": name, "window": number, "n_repeated": repeated, "text": text, "loss_spans": spans}
                )
                if len(out) == 256:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    fields = [("window", pa.int32()), ("n_repeated", pa.int32()), ("text", pa.string()), ("loss_spans", pa.list_(pa.list_(pa.int32())))]
    schema = pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), *fields])
    sized = turns.select("conv_id", "turn", "role", "text", F.lit(0).cast("long").alias("tokens"))
    rows = _grouped(sized.mapInArrow(count, sized.schema), "turn", "role", "text")
    return rows.mapInArrow(run, f"conv_id {kind}, window int, n_repeated int, text string, loss_spans array<array<int>>")


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text."""
    return [(_role(head), unescape(inside)) for head, inside in _TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted windows back into one row per conversation.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break per
    turn) cover each turn once; ``loss_chars`` and ``loss_sha256`` the
    assistant texts under the loss mask; ``formatted_chars`` all windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for name, parts in _conversations(batches):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            row = {"conv_id": name, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for part in parts:
                for role, text in read_turns(part["text"])[part["n_repeated"] :]:
                    turns.update(f"{role}\n{text}\n".encode())
                    row["n_turns"] += 1
                for begin, end in part["loss_spans"]:
                    text = unescape(part["text"][begin:end])
                    learned.update(text.encode())
                    row["loss_chars"] += len(text)
                row["formatted_chars"] += len(part["text"])
            out.append(row | {"turns_sha256": turns.hexdigest(), "loss_sha256": learned.hexdigest()})
            if len(out) == 1024:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = pa.schema(
        [
            ("conv_id", to_arrow_type(formatted.schema["conv_id"].dataType)),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )
    columns = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _grouped(formatted, "window").mapInArrow(run, columns)
