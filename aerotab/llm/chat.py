"""Formatting conversations as training windows with a token budget.

Turns are marked by a template whose control strings cannot occur in texts,
because texts are escaped.  A running sum of turn tokens chooses where a window
ends; windows always hold whole turns.  Each later window repeats the system
turn and a little history, and repeated turns carry no loss, so every assistant
text is a target exactly once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerotab.llm.text import written

START, STOP = "<|im_start|>", "<|im_end|>"
TARGET_ROLE = "assistant"

# Tokens of a window, and turns and tokens of history that a later window repeats.
WINDOW_TOKENS = 2048
HISTORY_TURNS = 2
HISTORY_TOKENS = 512

# Tokens that the template adds to a turn's own.
MARK_TOKENS = 8

WINDOWS = (
    "conv_id long, window int, text string, n_repeated int, n_tokens long, "
    "loss array<struct<start: int, stop: int>>"
)
READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    r"""``text`` without ``<|``: each ``<``, backslashes, ``|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Takes back ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_role(role: str) -> str:
    r"""``role`` on one line: line breaks become ``\n``, and backslashes are doubled."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def render(turns: list[Turn], repeated: int) -> tuple[str, list[dict]]:
    """The window's text and the places, in characters, of its targets."""
    parts, loss, at = [], [], 0
    for n, turn in enumerate(turns):
        head, text = f"{START}{format_role(turn.role)}\n", escape(turn.text)
        if turn.role == TARGET_ROLE and n >= repeated:
            loss.append({"start": at + len(head), "stop": at + len(head) + len(text)})
        parts += [head, text, f"{STOP}\n"]
        at += len(head) + len(text) + len(STOP) + 1
    return "".join(parts), loss


def windows(turns: Iterator[Turn], budget: int, history_turns: int, history_tokens: int) -> Iterator[tuple[list[Turn], int]]:
    """Turns of each window and how many of them are repeated.

    Holds one window at a time, however long the conversation is.
    """
    system, current, repeated, used = [], [], 0, 0
    for n, turn in enumerate(turns):
        if len(current) > repeated and used + turn.tokens > budget:
            yield current, repeated
            history, left = [], min(history_tokens, budget - turn.tokens - sum(t.tokens for t in system))
            for old in reversed(current[len(system) if current[:1] == system else 0:][-history_turns:]):
                if old.tokens > left:
                    break
                history.insert(0, old)
                left -= old.tokens
            current = system + history
            repeated, used = len(current), sum(t.tokens for t in current)
        current.append(turn)
        used += turn.tokens
        if n == 0 and turn.role == "system":
            system = [turn]
    if len(current) > repeated:
        yield current, repeated


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, loaded once in each Python worker, whose tasks share it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_file(path)
    encoder.encode_special_tokens = True
    return encoder


def format_conversations(
    conversations: DataFrame,
    tokenizer: str | None = None,
    budget: int = WINDOW_TOKENS,
    history_turns: int = HISTORY_TURNS,
    history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text).

    Columns: conv_id, window (from 0), text, n_repeated (turns at its start that
    earlier windows hold), n_tokens and loss (places of the targets in text, in
    characters).  ``tokenizer`` is a tokenizer file in JSON form; the default is
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.

    Turns are ordered by turn, nulls first, then by role and text, so ties have
    one order; repeated rows are turns of their own.  Null roles and texts are
    empty, and rows without a conversation id form one conversation.  A turn
    longer than the budget gets a window of its own beside the system turn.
    Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(path)

        def rows() -> Iterator[tuple[int | None, Turn]]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    texts = [t or "" for t in part["text"].to_pylist()]
                    sizes = [len(e.ids) + MARK_TOKENS for e in encoder.encode_batch(texts, add_special_tokens=False)]
                    for row in zip(part["conv_id"].to_pylist(), part["role"].to_pylist(), texts, sizes, strict=True):
                        yield row[0], Turn(row[1] or "", row[2], row[3])

        schema = pa.schema([
            ("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_repeated", pa.int32()),
            ("n_tokens", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
        ])
        out, size = [], 0
        for conv_id, turns in groupby(rows(), key=lambda row: row[0]):
            spans = windows((turn for _, turn in turns), budget, history_turns, history_tokens)
            for n, (chosen, repeated) in enumerate(spans):
                text, loss = render(chosen, repeated)
                out.append({"conv_id": conv_id, "window": n, "text": text, "n_repeated": repeated,
                            "n_tokens": sum(t.tokens for t in chosen), "loss": loss})
                size += len(text)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(build, WINDOWS)


def read_windows(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, each turn counted once.

    Reads roles, texts and loss places back from the formatted text: number of
    turns, SHA-256 of all turns (role, line break, text, line break), length and
    SHA-256 of the targets joined without anything between, characters of all
    windows and their number.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
        schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
        turn = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(STOP), re.DOTALL)
        state = None

        def done() -> dict:
            return dict(zip(names, [state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), *state[5:]], strict=True))

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or state[0] != row["conv_id"]:
                    if state is not None:
                        out.append(done())
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for n, (role, text) in enumerate(turn.findall(row["text"])):
                    if n >= row["n_repeated"]:
                        state[1] += 1
                        state[2].update(f"{read_role(role)}\n{unescape(text)}\n".encode())
                for place in row["loss"]:
                    target = unescape(row["text"][place["start"]:place["stop"]])
                    state[3] += len(target)
                    state[4].update(target.encode())
                state[5] += len(row["text"])
                state[6] += 1
            yield pa.RecordBatch.from_pylist(out, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([done()], schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, READ_BACK)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats and writes ``conversations``, then reads every one back from its windows."""
    return read_windows(written(format_conversations(conversations), "chat-windows"))
