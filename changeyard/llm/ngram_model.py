"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Tasks count word pairs and send them on in packed arrays. Each shard of the
hashes is then merged, sorted and written as one file of arrays under the
session's shared folder. Workers map the files into memory and look up whole
batches of words at a time, so that no model passes through the driver.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from changeyard.llm.shared import file_system, stored
from changeyard.llm.words import hash_pairs, hash_words
from changeyard.sources.tables import read_table
from changeyard.workspace import run_folder

#: Stand-ins for the hashes of a text's start, which is never predicted, and its end, which is.
START, END = np.uint64(1), np.uint64(2)
#: Words that a task counts before it sends the pairs on.
COUNTED_WORDS = 3_000_000
#: Training documents for each shard of the model, about.
SHARD_DOCUMENTS = 8192
#: Documents scored together.
BATCH_DOCUMENTS = 512

#: Arrays of a pair file (hash, count) and of a word file: hash, count, distinct words before it,
#: and how many words follow it once, twice, and more often.
PAIR_ARRAYS, WORD_ARRAYS = ("<u8", "<i8"), ("<u8", "<i8", "<u4", "<u4", "<u4", "<u4")


def word_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(start, words and end of every text in one row, tokens of each text with its end)."""
    hashes, counts = hash_words(texts)
    stream = np.full(len(hashes) + 2 * len(texts), END, np.uint64)
    ends = np.cumsum(counts + 2)
    is_word = np.ones(len(stream), bool)
    is_word[ends - 1] = is_word[ends - counts - 2] = False
    stream[is_word] = hashes
    stream[ends - counts - 2] = START
    return stream, counts + 1


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; shards hold ascending ranges of hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def by_shard(hashes: np.ndarray, shards: int, *arrays: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """(shard, the part of each array that belongs there)."""
    shard = shard_of(hashes, shards)
    order = np.argsort(shard, kind="stable")
    borders = np.flatnonzero(np.diff(shard[order], prepend=-1, append=shards))
    arrays = [a[order] for a in arrays]
    for a, b in zip(borders, borders[1:]):
        yield int(shard[order[a]]), [array[a:b].tobytes() for array in arrays]


def write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Writes arrays of equal length one after the other; the path of the new file."""
    store, root = file_system(folder)
    store.create_dir(root)
    name = f"{uuid.uuid4().hex}.arrays"
    with store.open_output_stream(f"{root}/{name}") as out:
        for array in arrays:
            out.write(array.tobytes())
    return f"{folder}/{name}"


def map_arrays(path: str, kinds: tuple[str, ...]) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory. A remote file is copied to disk, where it goes with the worker."""
    store, place = file_system(path)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(place, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as local, store.open_input_stream(place) as remote:
            shutil.copyfileobj(remote, local)
            local.flush()
            data = np.memmap(local, np.uint8, "r")
    widths = np.array([np.dtype(k).itemsize for k in kinds])
    borders = np.append(0, np.cumsum(widths * (len(data) // widths.sum())))
    return [data[a:b].view(k) for a, b, k in zip(borders, borders[1:], kinds)]


def discounts(counts: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2, and 3 or more, given how many things count 1 to 4."""
    once, twice = counts[0], counts[1]
    ratio = once / (once + 2 * twice) if once else 0.5
    off = [k - (k + 1) * ratio * counts[k] / counts[k - 1] if counts[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), off))])


@dataclass(frozen=True)
class PairModel:
    """Where the files of a model are, and its totals."""

    pair_files: tuple[tuple[int, str], ...]
    word_files: tuple[tuple[int, str], ...]
    shards: int
    #: Training tokens and distinct ones, training texts, and distinct pairs.
    tokens: int
    distinct: int
    texts: int
    pairs: int
    #: How many pairs occur 1 to 4 times, and how many words follow 1 to 4 different ones.
    pair_counts: tuple[int, ...]
    word_counts: tuple[int, ...]


def learn(docs: DataFrame) -> PairModel:
    """Counts the words and word pairs of all texts of ``docs``; null counts as empty."""
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    folder = run_folder(docs.sparkSession, "pair_model")
    partial = pa.schema([("shard", pa.int64()), ("kind", pa.string()), ("parts", pa.list_(pa.binary())),
                         ("path", pa.string()), ("totals", pa.list_(pa.int64()))])
    schema = "shard long, kind string, parts array<binary>, path string, totals array<long>"

    def rows(kind: str, sharded: Iterator[tuple[int, list[bytes]]]) -> list[dict]:
        return [{"shard": shard, "kind": kind, "parts": parts} for shard, parts in sharded]

    def counted(streams: list[np.ndarray]) -> pa.RecordBatch:
        stream = np.concatenate(streams)
        words, place = np.unique(stream, return_inverse=True)
        place = place.astype(np.uint64)
        pairs = (place[:-1] << np.uint64(32) | place[1:])[stream[1:] != START]
        pairs, counts = np.unique(pairs, return_counts=True)
        first, second = words[pairs >> np.uint64(32)], words[pairs & np.uint64(0xFFFFFFFF)]
        return pa.RecordBatch.from_pylist(rows("pairs", by_shard(
            hash_pairs(first, second), shards, first, second, counts.astype("<u4"))), schema=partial)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                texts = batch["text"].slice(at, BATCH_DOCUMENTS).cast(pa.binary()).to_pylist()
                streams.append(word_stream([t or b"" for t in texts])[0])
                size += len(streams[-1])
                if size >= COUNTED_WORDS:
                    yield counted(streams)
                    streams, size = [], 0
        if streams:
            yield counted(streams)

    def joined(group: pa.Table, kinds: tuple[str, ...]) -> list[np.ndarray]:
        parts = group["parts"].to_pylist()
        return [np.concatenate([np.frombuffer(p[i], kind) for p in parts]) for i, kind in enumerate(kinds)]

    def merge_pairs(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        """Writes a shard of pairs, and passes on what its pairs say about their words."""
        first, second, counts = joined(group, ("<u8", "<u8", "<u4"))
        hashes = hash_pairs(first, second)
        order = np.argsort(hashes)
        new = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[0]] ^ np.uint64(1)))
        counts = np.add.reduceat(counts[order].astype(np.int64), new)
        first, second, hashes = (a[order[new]] for a in (first, second, hashes))
        words, place = np.unique(np.concatenate([first, second]), return_inverse=True)
        before, after = place[:len(first)], place[len(first):]
        about = [np.bincount(after, counts, len(words)), np.bincount(after, minlength=len(words)),
                 *(np.bincount(before[own], minlength=len(words)) for own in (counts == 1, counts == 2, counts > 2))]
        listed = {"shard": key[0].as_py(), "kind": "pair file", "path": write_arrays(folder, hashes, counts),
                  "totals": [len(hashes), *(int((counts == k).sum()) for k in (1, 2, 3, 4))]}
        kinds = WORD_ARRAYS[1:]
        return pa.Table.from_pylist([listed, *rows("words", by_shard(
            words, shards, words, *(a.astype(k) for a, k in zip(about, kinds))))], schema=partial)

    def merge_words(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        """Writes a shard of words; the list of pair files passes through."""
        if key[1].as_py() != "words":
            return group
        hashes, *about = joined(group, WORD_ARRAYS)
        words, place = np.unique(hashes, return_inverse=True)
        about = [np.bincount(place, a, len(words)).astype(k) for a, k in zip(about, WORD_ARRAYS[1:])]
        totals = [int(about[0].sum()), int((about[0] > 0).sum()), int(about[0][words == END].sum()),
                  *(int((about[1] == k).sum()) for k in (1, 2, 3, 4))]
        return pa.Table.from_pylist([{"shard": key[0].as_py(), "kind": "word file",
                                      "path": write_arrays(folder, words, *about), "totals": totals}], schema=partial)

    files = stored(docs.select("text").mapInArrow(count, schema)
                   .groupBy("shard").applyInArrow(merge_pairs, schema)
                   .groupBy("shard", "kind").applyInArrow(merge_words, schema)
                   .select("shard", "kind", "path", "totals"), "pair_model_files").collect()
    pairs, words = ([f for f in files if f.kind == kind] for kind in ("pair file", "word file"))
    pair_totals = np.sum([f.totals for f in pairs] or [[0] * 5], axis=0).tolist()
    word_totals = np.sum([f.totals for f in words] or [[0] * 7], axis=0).tolist()
    return PairModel(*(tuple(sorted((f.shard, f.path) for f in kind)) for kind in (pairs, words)), shards,
                     *word_totals[:3], pair_totals[0], tuple(pair_totals[1:]), tuple(word_totals[3:]))


class _Tables:
    """The files of a model as one worker sees them."""

    def __init__(self, model: PairModel):
        self.shards = model.shards
        self.pairs = {shard: map_arrays(path, PAIR_ARRAYS) for shard, path in model.pair_files}
        self.words = {shard: map_arrays(path, WORD_ARRAYS) for shard, path in model.word_files}

    def look_up(self, files: dict[int, list[np.ndarray]], hashes: np.ndarray, columns: int) -> np.ndarray:
        """What the files say about ascending ``hashes``; zeros for those they lack."""
        found = np.zeros((columns, len(hashes)))
        shard = shard_of(hashes, self.shards)
        borders = np.flatnonzero(np.diff(shard, prepend=-1, append=self.shards))
        for a, b in zip(borders, borders[1:]):
            if int(shard[a]) in files:
                known, *about = files[int(shard[a])]
                place = np.minimum(np.searchsorted(known, hashes[a:b]), len(known) - 1)
                hit = np.flatnonzero(known[place] == hashes[a:b])
                for row, array in zip(found, about):
                    row[a + hit] = array[place[hit]]
        return found


@lru_cache(maxsize=1)
def _tables(model: PairModel) -> _Tables:
    return _Tables(model)


def score_texts(texts: list[bytes], model: PairModel) -> list[tuple[int, int, float, float]]:
    """(tokens, known tokens, log10 probability by word counts alone, log10 probability) of each text."""
    tables = _tables(model)
    stream, tokens = word_stream(texts)
    words, place = np.unique(stream, return_inverse=True)
    count, before, once, twice, more = tables.look_up(tables.words, words, 5)
    off_pair, off_word = discounts(model.pair_counts), discounts(model.word_counts)
    # A word by itself: by how many different words it follows, and some of the rest for unknown words.
    taken = off_word[np.minimum(before, 3).astype(int)]
    spared = off_word[1:3] @ model.word_counts[:2] + off_word[3] * (model.distinct - sum(model.word_counts[:2]))
    alone = (before - taken + spared / (model.distinct + 1)) / model.pairs if model.pairs else np.ones(len(words))
    # A word after another: by the count of the pair, and the rest by the word itself.
    total = np.where(words == START, model.texts, count)
    rest = np.divide(off_pair[1] * once + off_pair[2] * twice + off_pair[3] * more, total,
                     out=np.ones(len(words)), where=total > 0)
    token = np.flatnonzero(stream != START)
    word, context = place[token], place[token - 1]
    pairs, pair = np.unique(hash_pairs(stream[token - 1], stream[token]), return_inverse=True)
    seen, = tables.look_up(tables.pairs, pairs, 1)
    seen = (seen - off_pair[np.minimum(seen, 3).astype(int)])[pair]
    chance = seen / np.maximum(total[context], 1) + rest[context] * alone[word]
    base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))[word]
    starts = np.cumsum(tokens) - tokens
    return list(zip(tokens.tolist(), np.add.reduceat((count > 0)[word].astype(int), starts).tolist(),
                    np.add.reduceat(base, starts).tolist(), np.add.reduceat(np.log10(chance), starts).tolist()))


def text_probability(text: Column | str, model: PairModel) -> Column:
    """Struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for a text column.

    Words are runs of anything but ASCII white space, A-Z in lower case; each
    text has one more token for its end. ``score`` is the model's log10
    probability of the text, ``base_score`` that of its words one by one,
    each count raised by a half. Null counts as empty.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    @arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def probability(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), BATCH_DOCUMENTS):
            rows += score_texts([t or b"" for t in texts[at:at + BATCH_DOCUMENTS].cast(pa.binary()).to_pylist()], model)
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return probability(text)


def text_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of four fifths of them; the rest is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = learn(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), text_probability("text", model).alias("p"))
            .select("doc_id", "held_out", "p.*", F.lit(model.tokens).cast("long").alias("train_tokens")))
