"""Packing tokenised documents into fixed-length training sequences.

Sequences are filled greedily, largest document first. Then the smallest
document of a sequence gives way to two unpacked ones, where those two fill
the gap it leaves more tightly (best-two-fit).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from changeyard.llm.tokens import REMEMBERED, text_encoder
from changeyard.sources.tables import read_table
from changeyard.workspace import ship_package

#: Tokens of one training sequence.
CAPACITY = 2048
#: Pieces packed together in one group. Each group leaves at most a few sequences partly empty.
GROUP_PIECES = 32_768
#: Documents a task tokenises at a time.
BATCH_DOCUMENTS = 256

PIECES = "packing_group long, doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``n`` tokens: full ones, after a first that may be shorter."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                 group_pieces: int = GROUP_PIECES, keep_ids: bool = False, remembered: int = REMEMBERED) -> DataFrame:
    """Tokenised pieces of every document, dealt into groups of about ``group_pieces`` for packing.

    One row for each piece with its place in the document and the CRC-32 of
    its ids (little-endian, 32 bits each), and those ``ids`` themselves if
    asked for. ``end_id`` follows each document. Null texts are empty. A worker
    remembers the ids of ``remembered`` pieces of text: fewer save memory, more save time.
    """
    ship_package()
    groups = max(1, round(docs.count() / group_pieces))
    fields = ["packing_group", "doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, remembered)
        # Dealt out in turn, so that no key, however frequent, makes a group large.
        turn = TaskContext.get().partitionId() * 7919
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(at, BATCH_DOCUMENTS)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                    for piece, (start, length) in enumerate(cut(len(data) // 4, capacity)):
                        own = data[4 * start:4 * (start + length)]
                        turn += 1
                        rows.append((turn % groups, doc_id, piece, start, length, zlib.crc32(own), own)[:len(fields)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE_TYPES)], names=fields)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES + (", ids binary" if keep_ids else ""))


_PIECE_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


class _Stock:
    """Unpacked pieces by length, with the lengths in stock as the bits of one number."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity, self.present, self.mirrored = capacity, 0, 0
        self.rows: dict[int, list[int]] = {}
        for row, length in enumerate(lengths.tolist()):
            self.rows.setdefault(length, []).append(row)
        for length in self.rows:
            self._mark(length)

    def _mark(self, length: int) -> None:
        self.present ^= 1 << length
        self.mirrored ^= 1 << (self.capacity - length)

    def take(self, length: int) -> int:
        rows = self.rows[length]
        row = rows.pop()
        if not rows:
            del self.rows[length]
            self._mark(length)
        return row

    def put_back(self, length: int, row: int) -> None:
        if length not in self.rows:
            self.rows[length] = []
            self._mark(length)
        self.rows[length].append(row)

    def largest(self, room: int) -> int:
        """The largest length in stock that fits ``room``; 0 if none does."""
        return max(0, (self.present & ((2 << room) - 1)).bit_length() - 1)

    def best_two(self, room: int, above: int) -> tuple[int, int] | None:
        """Two lengths in stock whose sum is largest in ``room`` and over ``above``."""
        for total in range(room, above, -1):
            # Bit a of the shifted mirror is set if total - a is in stock.
            both = self.present & (self.mirrored >> (self.capacity - total))
            while both:
                one = both.bit_length() - 1
                two = total - one
                if one != two or len(self.rows[one]) > 1:
                    return one, two
                both ^= 1 << one
        return None


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces of the given lengths (1 to ``capacity``)."""
    stock = _Stock(lengths, capacity)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while stock.present:
        packed, room = [], capacity
        while length := stock.largest(room):
            packed.append((length, stock.take(length)))
            room -= length
        while room and len(packed) > 1 and (two := stock.best_two(room + packed[-1][0], packed[-1][0])):
            smallest = packed.pop()
            packed += [(length, stock.take(length)) for length in two]
            stock.put_back(*smallest)
            packed.sort(reverse=True)
            room += smallest[0] - sum(two)
        at = 0
        for length, row in packed:
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    Pieces of one ``packing_group`` are packed together, by their ``length``
    (1 to ``capacity``). Other columns are passed on. Sequences have no gaps
    and are numbered apart from each other, not in a row. Repeated pieces are
    packed as often as they come.
    """
    names = [c for c in pieces.columns if c not in ("packing_group", "sequence_id", "offset")]

    def packed(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        # A worker that tokenised before still holds its words, and packing needs that memory.
        text_encoder.cache_clear()
        sequence, offset = best_two_fit(group["length"].to_numpy(), capacity)
        return (group.select(names).append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    kinds = dict((f.name, f.dataType.simpleString()) for f in pieces.schema)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in names), "sequence_id long", "offset long"])
    ship_package()
    return pieces.select("packing_group", *names).groupBy("packing_group").applyInArrow(packed, schema)


def packing_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens: where each piece went."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(read_table(spark, folder, "documents"), tokenizer, end_id=0))
