"""Chat formatting that reads back exactly.

A conversation becomes one string, turn after turn:

    assistant:   <s>text</s>
    any other:   [INST] role
                 text [/INST]

The rendered turn is parsed again. The parser refuses control strings inside a
role or text. If it does not return the same role and text, their control
strings are escaped with a backslash after the first character; the parser
removes one such backslash. What already looks escaped gets one more.

Turns are ordered by turn number, then role and text; a null number comes
first, a null role or text counts as empty, and repeated turns all stay. Each
turn without a conversation id is a conversation of its own. An
empty table gives an empty result. Other columns are not read. Conversations
are streamed in order from sorted partitions, so a task holds a batch of
turns at a time however long one conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
BARE = re.compile(r"[<\[]/?(?:s>|INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
IN_ROLE = re.compile(r"\\([n\\])")
ASSISTANT_TURN = re.compile(r"<s>(?P<text>.*?)</s>", re.S)
OTHER_TURN = re.compile(r"\[INST\] (?P<role>.*?)\n(?P<text>.*?) \[/INST\]", re.S)

TURN_SCHEMA = "conv_id long, formatted string, loss_start int, loss_length int"
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered string; raises ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        found = ASSISTANT_TURN.match(formatted, at) or OTHER_TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn starts at character {at}")
        parts = {"role": ASSISTANT, **found.groupdict()}
        if any(BARE.search(p) for p in parts.values()):
            raise ValueError(f"the turn at character {at} holds a bare control string")
        role = IN_ROLE.sub(lambda m: {"n": "\n"}.get(m[1], m[1]), unescape(parts["role"]))
        turns.append((role, unescape(parts["text"])))
        at = found.end()
    return turns


def _wrap(role: str, text: str) -> str:
    return f"<s>{text}</s>" if role == ASSISTANT else f"[INST] {role}\n{text} [/INST]"


def render(role: str, text: str) -> str:
    """One turn as text that parses back to the same role and text."""
    plain = _wrap(role, text)
    try:
        if parse(plain) == [(role, text)]:
            return plain
    except ValueError:
        pass
    label = role if role == ASSISTANT else escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    escaped = _wrap(label, escape(text))
    if parse(escaped) != [(role, text)]:
        raise ValueError("a turn does not read back from its escaped form")
    return escaped


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn's part of its conversation's string, in order, with the span that counts for loss.

    A conversation's string is its parts put together. The span is the
    assistant's text inside the part, still escaped; it is empty for others.
    The rows of a conversation are adjacent and in order within a partition.
    """
    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [render(r, t) for r, t in zip(batch["role"], batch["text"])]
            spans = [(3, len(p) - 7) if r == ASSISTANT else (0, 0) for r, p in zip(batch["role"], parts)]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": parts,
                                "loss_start": [s for s, _ in spans], "loss_length": [n for _, n in spans]})

    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                            F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInPandas(rendered, TURN_SCHEMA)


class _Reader:
    """Running digests of one conversation, read back from its formatted parts."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all_text, self.loss_text = hashlib.sha256(), hashlib.sha256()

    def read(self, part: str, start: int, length: int) -> None:
        for role, text in parse(part):
            self.turns += 1
            self.all_text.update(f"{role}\n{text}\n".encode())
        loss = unescape(part[start:start + length])
        self.loss_text.update(loss.encode())
        self.loss_chars += len(loss)
        self.chars += len(part)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all_text.hexdigest(), self.loss_chars,
                self.loss_text.hexdigest(), self.chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the loss text parsed from `format_turns`."""
    columns = [c.split()[0] for c in DIGEST_SCHEMA.split(", ")]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = None
        for batch in batches:
            done = []
            for conv_id, part, start, length in batch.itertuples(index=False):
                if reader is None or reader.conv_id != conv_id:
                    if reader is not None:
                        done.append(reader.row())
                    reader = _Reader(conv_id)
                reader.read(part, start, length)
            yield pd.DataFrame(done, columns=columns)
        if reader is not None:
            yield pd.DataFrame([reader.row()], columns=columns)

    return formatted.mapInPandas(digests, DIGEST_SCHEMA)
