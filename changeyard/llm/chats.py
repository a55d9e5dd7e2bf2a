"""Conversations as training text, checked by reading them back.

A turn is written as ``<|im_start|>role``, a line break, its text,
``<|im_end|>`` and a line break. The written turn is parsed again, by a parser
that takes no control string inside a role or text. If the turn does not come
back as it was, because it holds control strings of its own, it is written
escaped: a backslash goes after the ``<|`` of every control string, escaped ones
included, and the parser takes one away. So a trainer that turns control strings
into special tokens only ever sees those of real turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.workspace import ship_package

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_(?:end\|>(\n)|end\|>|start\|>)", re.S)
_RAW = re.compile(r"<\|im_(?:start|end)\|>")
_CONTROL = re.compile(r"<\|(\\*im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\|\\(\\*im_(?:start|end)\|>)")
_ESCAPED_ROLE = re.compile(r"\\(.)")

#: Characters of finished conversations that are passed on together.
BATCH_CHARS = 4_000_000


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn; start and end are where the text stands in ``formatted``."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found or not found[3] or _RAW.search(found[1]):
            raise ValueError(f"no turn at character {at}")
        role = _ESCAPED_ROLE.sub(lambda m: "\n" if m[1] == "n" else m[1], found[1])
        turns.append((role, _ESCAPED.sub(r"<|\1", found[2]), found.start(2), found.end(2)))
        at = found.end()
    return turns


def render_turn(role: str, text: str) -> str:
    """One written turn that :func:`parse` turns back into exactly ``role`` and ``text``."""
    def comes_back(written: str) -> bool:
        try:
            return [turn[:2] for turn in parse(written)] == [(role, text)]
        except ValueError:
            return False

    written = f"<|im_start|>{role}\n{text}<|im_end|>\n"
    if not comes_back(written):
        safe_role = role.replace("\\", "\\\\").replace("\n", "\\n").replace("<|", "<\\|")
        written = f"<|im_start|>{safe_role}\n" + _CONTROL.sub(r"<|\\\1", text) + "<|im_end|>\n"
        if not comes_back(written):
            raise ValueError(f"a turn of role {role!r} cannot be written reversibly")
    return written


def format_chats(turns: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted`` text and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The spans
    (``start``, ``end``, in characters) cover the texts of the learnt role.
    Null roles and texts are empty, rows without ``conv_id`` form one
    conversation, and turns with equal numbers (null first) follow each other
    by role and text. A task holds one conversation at a time.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(span))])

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, list]]:
        current, parts, spans, at = None, [], [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if parts and conv_id != current:
                    yield current, "".join(parts), spans
                    parts, spans, at = [], [], 0
                current = conv_id
                written = render_turn(role, text)
                if role == learnt_role:
                    (_, _, start, end), = parse(written)
                    spans.append({"start": at + start, "end": at + end})
                parts.append(written)
                at += len(written)
        if parts:
            yield current, "".join(parts), spans

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in conversations(batches):
            rows.append(row)
            size += len(row[1])
            if size >= BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    ship_package()
    empty = F.lit("")
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").alias("turn"),
                         F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(write, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as sizes and SHA-256 digests.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the spans.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                formatted = row["formatted"]
                turns = hashlib.sha256()
                found = parse(formatted)
                for role, text, _, _ in found:
                    turns.update(f"{role}\n{text}\n".encode())
                learnt = "".join(_ESCAPED.sub(r"<|\1", formatted[s["start"]:s["end"]]) for s in row["loss_spans"])
                rows.append({"conv_id": row["conv_id"], "n_turns": len(found), "turns_sha256": turns.hexdigest(),
                             "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(),
                             "formatted_chars": len(formatted)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    ship_package()
    return chats.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")
