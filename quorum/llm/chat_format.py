"""Formatting conversations for training, with a round trip for every turn.

A turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``
with another line break. Each rendered turn is parsed again. If that does not
give back the role and text it came from, because they hold control strings or
what looks like an escaped one, these are escaped once more until it does.

Turns are rendered one by one, so the size of a conversation does not matter.
The formatted conversation is its rendered turns in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# A control string with any number of backslashes after its first character.
_CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
LEARNED_ROLE = "assistant"


def _escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|\2|>", text)


def _unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"<{m[1][1:]}|{m[2]}|>", text)


def _escape_role(role: str) -> str:
    return _escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(role))


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the text starts
    and ends. Raises ``ValueError`` at anything else."""
    turns, at = [], 0
    while at < len(text):
        line, end = text.find("\n", at), text.find(END + "\n", at)
        if not text.startswith(START, at) or line < 0 or end < line:
            raise ValueError(f"no turn at character {at}")
        role, body = text[at + len(START) : line], text[line + 1 : end]
        if START in role + "\0" + body or END in role + "\0" + body:
            raise ValueError(f"control string within the turn at character {at}")
        turns.append((_unescape_role(role), _unescape(body), line + 1, end))
        at = end + len(END) + 1
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped as far as the parser needs to recover it."""
    shown_role, shown = role, text
    while True:
        turn = f"{START}{shown_role}\n{shown}{END}\n"
        try:
            found = [t[:2] for t in parse(turn)]
        except ValueError:
            found = []
        if found == [(role, text)]:
            return turn
        shown_role, shown = _escape_role(role), _escape(text)


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each row of ``conversations(conv_id, turn, role, text)`` as
    ``formatted``, with ``loss_start`` and ``loss_end``, the characters of it
    that a model learns from: the assistant's texts.

    A null role or text is an empty one. Other columns are dropped.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                turn = render(role or "", text or "")
                start, end = parse(turn)[0][2:] if role == LEARNED_ROLE else (None, None)
                rows.append({"formatted": turn, "loss_start": start, "loss_end": end})
            new = pa.RecordBatch.from_pylist(
                rows, pa.schema([("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), *new.columns], ["conv_id", "turn", *new.schema.names]
            )

    kept = conversations.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    ids = ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    return kept.mapInArrow(formatted, f"{ids}, formatted string, loss_start long, loss_end long")


def read_conversations(turns: DataFrame) -> DataFrame:
    """What formatted ``turns`` say of each conversation: ``n_turns``, a
    SHA-256 of its roles and texts, the length and SHA-256 of all text under
    the loss mask, and ``formatted_chars``.

    Turns come in order of ``turn``, equal ones in order of their text. A
    conversation streams through its task, which keeps no more than a batch of
    it. Rows without a ``conv_id`` are one conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None
        all_turns = learned = hashlib.sha256()
        done: list[dict] = []

        def close() -> None:
            if counts:
                done.append({"conv_id": current, "turns_sha256": all_turns.hexdigest(), "loss_sha256": learned.hexdigest(), **counts})

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                done,
                pa.schema([("conv_id", kept), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                           ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]),
            )

        kept = None
        for batch in batches:
            kept = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if counts is None or row["conv_id"] != current:
                    close()
                    current, counts = row["conv_id"], {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    all_turns, learned = hashlib.sha256(), hashlib.sha256()
                for role, text, _, _ in parse(row["formatted"]):
                    counts["n_turns"] += 1
                    all_turns.update(f"{role}\n{text}\n".encode())
                if row["loss_start"] is not None:
                    text = _unescape(row["formatted"][row["loss_start"] : row["loss_end"]])
                    counts["loss_chars"] += len(text)
                    learned.update(text.encode())
                counts["formatted_chars"] += len(row["formatted"])
            yield flush()
            done.clear()
        close()
        if done:
            yield flush()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(read, schema)
