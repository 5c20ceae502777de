"""Format conversations as training windows of a bounded number of tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import WordEncoder, word_encoder

#: A turn is written ``<s>[INST]role[/INST]text</s>``.
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_CONTROL = re.compile(r"(<(?=\\*/?s>)|\[(?=\\*/?INST\]))")
_ESCAPED = re.compile(r"(<(?=\\+/?s>)|\[(?=\\+/?INST\]))\\")


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into those that have some already."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def turn_head(role: str) -> str:
    return f"<s>[INST]{escape(role)}[/INST]"


def turn_tokens(encoder: WordEncoder, roles: list[str], texts: list[str]) -> list[int]:
    """Tokens of each turn as a window holds it: with its marks, role and escapes."""
    written = [f"{turn_head(role)}{escape(text)}</s>" for role, text in zip(roles, texts)]
    return encoder.encode(pa.array(written, pa.string()))[1].tolist()


def joint_tokens(encoder: WordEncoder) -> int:
    """By how many tokens two turns together differ from both apart: -1 if the marks where they meet share a token."""
    turn = f"{turn_head('')}</s>"
    one, two = encoder.encode(pa.array([turn, turn + turn]))[1].tolist()
    return two - 2 * one


@dataclass
class Turn:
    role: str
    text: str
    tokens: int


@dataclass
class Windows:
    """Cuts one conversation, turn by turn, into windows; holds no more than the turns of one window."""

    budget: int
    history: int
    #: Counted with every turn; a window has one joint fewer than turns.
    joint: int = 0
    system: Turn | None = None
    #: Repeated turns, then new ones, with the number of tokens up to each one's end.
    turns: list[Turn] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    repeated: int = 0

    def _append(self, turn: Turn) -> None:
        self.turns.append(turn)
        self.ends.append((self.ends[-1] if self.ends else 0) + turn.tokens + self.joint)

    def add(self, turn: Turn) -> dict | None:
        """Take the next turn; returns the window before it if the turn doesn't fit there."""
        done = None
        if len(self.turns) > self.repeated and self.ends[-1] + turn.tokens > self.budget:
            done = self.window()
            # The latest turns whose tokens fit both the history's limit and the room beside the system turn.
            held = self.system.tokens + self.joint if self.system else 0
            room = min(self.history + self.joint, self.budget - held - turn.tokens)
            first = len(self.turns)
            while first and self.turns[first - 1] is not self.system and \
                    self.ends[-1] - (self.ends[first - 2] if first > 1 else 0) <= room:
                first -= 1
            past = self.turns[first:]
            self.turns, self.ends = [], []
            for kept in ([self.system] if self.system else []) + past:
                self._append(kept)
            self.repeated = len(self.turns)
        self._append(turn)
        if turn.role == "system" and self.system is None:
            self.system = turn
        return done

    def window(self) -> dict:
        """The formatted window; ``loss`` has the code point spans of its new assistant texts."""
        parts, length, loss = [], 0, []
        for k, turn in enumerate(self.turns):
            head, text = turn_head(turn.role), escape(turn.text)
            start = length + len(head)
            if k >= self.repeated and turn.role == "assistant":
                loss.append({"start": start, "end": start + len(text)})
            parts += [head, text, "</s>"]
            length = start + len(text) + 4
        return {"formatted": "".join(parts), "loss": loss, "n_turns": len(self.turns), "n_repeated": self.repeated,
                "n_tokens": self.ends[-1] - self.joint}


def each_key(batches: Iterator[pa.RecordBatch], start: Callable, take: Callable, finish: Callable,
             schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Fold rows sorted by their first column, one key at a time, in memory that no key's size drives.

    ``start(key)`` makes a state, ``take(state, row)`` and ``finish(state)``
    return lists of output rows.
    """
    key, state, seen = None, None, False
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            now = row[batch.schema.names[0]]
            if not seen or now != key:
                out += finish(state) if seen else []
                key, state, seen = now, start(now), True
            out += take(state, row)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
    if seen and (out := finish(state)):
        yield pa.RecordBatch.from_pylist(out, schema)


_WINDOWS = ("conv_id long, window long, formatted string, loss array<struct<start:int,end:int>>, "
            "n_turns int, n_repeated int, n_tokens long")


def format_conversations(rows: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of conversations from rows of ``conv_id, turn, role, text``.

    Running totals of the turns' tokens, as written with marks, role and
    escapes, decide where a window ends, always between turns.  Each further window starts with the first system turn and
    with the latest turns of up to ``history`` tokens.  Repeated turns bear no
    loss; every assistant text bears loss once.  Only a turn that is longer
    than the budget, alone or with the system turn, makes a longer window, since
    turns are never cut.

    Rows are taken by turn, then role and text, so repeated rows are further
    turns.  Null texts and roles are empty; a null ``conv_id`` is one
    conversation.  A conversation is read in order by one task, which keeps
    one window of it, and its windows follow each other in one partition.
    """
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                       *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def numbered(state, window):
        state["next"] += 1
        return [{"conv_id": state["conv_id"], "window": state["next"] - 1, **window}]

    def take(state, row):
        done = state["windows"].add(Turn(row["role"], row["text"], row["tokens"]))
        return numbered(state, done) if done else []

    def windows(batches):
        encoder = word_encoder(tokenizer)
        joint = joint_tokens(encoder)

        def start(conv_id):
            return {"conv_id": conv_id, "next": 0, "windows": Windows(budget, history, joint)}

        counted = (batch.append_column("tokens", pa.array(
            turn_tokens(encoder, batch.column(1).to_pylist(), batch.column(2).to_pylist()), pa.int64())) for batch in batches)
        schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("formatted", pa.string()),
                            ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                            ("n_turns", pa.int32()), ("n_repeated", pa.int32()), ("n_tokens", pa.int64())])
        return each_key(counted, start, take, lambda state: numbered(state, state["windows"].window()), schema)

    return ordered.mapInArrow(windows, _WINDOWS)


def read_turns(formatted: str, n_repeated: int = 0) -> list[tuple[str, str]]:
    """The roles and texts of a window's turns, without the first ``n_repeated``."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)[n_repeated:]]
