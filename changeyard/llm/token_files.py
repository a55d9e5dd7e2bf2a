"""Token ids of a corpus as compact binary files, in document order.

A file holds the documents of one range of ids as a run of segments. A
segment is five 64-bit numbers (documents, ids, blocks, words, numbers kept
aside), then the document ids (64 bits each; the lowest value stands for
null), ids per document, first word of each block (32 bits each), Simple-8b
words and numbers kept aside (64 bits each), all little-endian.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.llm import simple8b
from changeyard.llm.shared import file_system, stored
from changeyard.llm.tokens import text_encoder
from changeyard.sources.tables import read_table
from changeyard.workspace import run_folder

#: Documents of one file, about.
FILE_DOCUMENTS = 4096
#: Documents of one segment.
SEGMENT_DOCUMENTS = 256
#: Size of the texts that are encoded together, about.
ENCODED_BYTES = 8 * 1024 * 1024

NO_ID = np.iinfo(np.int64).min
HEADER, PARTS = 5, ("<i8", "<u4", "<u4", "<u8", "<u8")


def segment(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment of a token file."""
    words, first_words, aside = simple8b.encode(ids)
    header = np.array([len(doc_ids), len(ids), len(first_words), len(words), len(aside)], "<u8")
    parts = [np.asarray(part, kind) for part, kind in zip((doc_ids, lengths, first_words, words, aside), PARTS)]
    return b"".join([header.tobytes(), *(part.tobytes() for part in parts)])


def segments(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, ids per document, ids) of each segment of an open token file."""
    while head := file.read(8 * HEADER):
        docs, length, blocks, words, aside = np.frombuffer(head, "<u8").tolist()
        doc_ids, lengths, first_words, packed, kept = (
            np.frombuffer(file.read(n * np.dtype(kind).itemsize), kind)
            for n, kind in zip((docs, docs, blocks, words, aside), PARTS))
        yield doc_ids, lengths, simple8b.decode(packed, first_words, kept, length)


def text_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``ENCODED_BYTES`` of ``text``, so that a word many documents share is looked up once."""
    size = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
    run = (np.cumsum(size) - size) // ENCODED_BYTES
    borders = [*np.unique(run, return_index=True)[1].tolist(), batch.num_rows]
    for start, end in zip(borders, borders[1:]):
        yield batch.slice(start, end - start)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the ids of ``docs`` under ``folder`` in ascending ``doc_id`` order (null last), and lists the files.

    ``end_id`` follows each document; null texts are empty. Rows with the same
    id follow each other by text. The list has one row per file: ``number`` in
    order, ``path``, ``documents`` and ``tokens``. A repeated task writes a new
    file, and only files of tasks that succeeded are listed.
    """
    files = max(1, -(-docs.count() // FILE_DOCUMENTS))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = text_encoder(tokenizer), TaskContext.get().partitionId()
        store, root = file_system(folder)
        store.create_dir(root)
        name, documents, tokens = f"{number:06d}-{uuid.uuid4().hex}.tokens", 0, 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for run in (run for batch in batches for run in text_runs(batch)):
                doc_ids = run["doc_id"].fill_null(NO_ID).to_numpy()
                texts = encoder.encode(run["text"].to_pylist())
                for at in range(0, len(texts), SEGMENT_DOCUMENTS):
                    part = [np.append(ids, np.uint32(end_id)) for ids in texts[at:at + SEGMENT_DOCUMENTS]]
                    lengths = [len(ids) for ids in part]
                    out.write(segment(doc_ids[at:at + SEGMENT_DOCUMENTS], lengths, np.concatenate(part)))
                    documents, tokens = documents + len(part), tokens + sum(lengths)
        if documents:
            yield pa.RecordBatch.from_pylist(
                [{"number": number, "path": f"{folder}/{name}", "documents": documents, "tokens": tokens}])

    order = [F.col("doc_id").asc_nulls_last(), F.col("text").asc()]
    listed = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, order[0])
              .sortWithinPartitions(*order)
              .mapInArrow(write, "number long, path string, documents long, tokens long"))
    return stored(listed, "token_file_list")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the listed files: ``doc_id``, ``start`` (ids of all before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = file_system(row["path"])
                start = row["start"]
                with store.open_input_file(path) as file:
                    for doc_ids, lengths, ids in segments(file):
                        ends = np.cumsum(lengths, dtype=np.int64)
                        data = pa.py_buffer(ids.astype("<u4").tobytes())
                        offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32).tobytes())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(start + ends - lengths),
                             pa.array(lengths.astype(np.int64)),
                             pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])],
                            names=["doc_id", "start", "n_tokens", "ids"])
                        start += int(ends[-1])

    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("number", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return (placed.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads them back: place, length and checksum of each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, folder, "documents"), run_folder(spark, "token_files"), tokenizer, 2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
