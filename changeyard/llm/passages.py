"""Removing passages that an earlier document, or an earlier place of the same one, already holds.

Every run of a fixed number of words is a window, and a window whose words
also start earlier in the corpus goes. Neighbouring windows mostly share their
minimiser, the run of a few words with the smallest hash. They travel together,
as one packed string, to the bucket of that minimiser, so that equal windows
meet there without each being sent by itself. Sorting their hashes brings equal
ones together, and their bytes are compared before anything counts as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from changeyard.llm.shared import stored
from changeyard.llm.words import mixed
from changeyard.sources.tables import read_table
from changeyard.workspace import ship_package

#: Words of a window, and of the runs out of which its minimiser is chosen.
WINDOW, RUN = 20, 4
#: Bytes of text that a task looks at together, and that a bucket gets, about.
TOGETHER = 12_000_000
#: Packed strings hold their text about this many times, because neighbours overlap.
OVERLAP = 3

_STEP = 1 << 18
_BASE = int(np.random.default_rng(31).integers(2**63, dtype=np.uint64)) | 1
_CODES = np.random.default_rng(32).integers(1, 2**63, 256, np.uint64)
_CODES[ord(" ")] = 0


def _powers(base: int, n: int) -> np.ndarray:
    row = np.full(n, base % 2**64, np.uint64)
    row[:1] = 1
    return np.multiply.accumulate(row)


_UP, _DOWN = _powers(_BASE, _STEP), _powers(pow(_BASE, -1, 2**64), _STEP)


class Words:
    """The words of several texts, each text being words with one space between, and hashes of any run of them."""

    def __init__(self, texts: list[bytes]):
        self.raw = b" ".join(texts) + b" " * 8
        self.data = np.frombuffer(self.raw, np.uint8)[:-7]
        spaces = np.flatnonzero(self.data == ord(" "))
        #: Where each word begins, and one place more.
        self.begin = np.append(0, spaces + 1)
        steps = len(self.data) // _STEP + 1
        up, self._down = _powers(pow(_BASE, _STEP, 2**64), steps), _powers(pow(_BASE, -_STEP, 2**64), steps)
        # Sum of all that stands before each word.
        self._before, total, done = np.zeros(len(self.begin), np.uint64), np.zeros(1, np.uint64), 0
        for step in range(steps):
            part = self.data[step * _STEP:(step + 1) * _STEP]
            sums = np.concatenate([total, total + up[step] * np.cumsum(_CODES[part] * _UP[:len(part)])])
            until = np.searchsorted(self.begin, step * _STEP + len(part), side="right")
            self._before[done:until] = sums[self.begin[done:until] - step * _STEP]
            total, done = sums[-1:], until

    def hashes(self, first: np.ndarray, count: int) -> np.ndarray:
        """Hashes of ``count`` words from each word number in ``first``."""
        begin = self.begin[first]
        return mixed((self._before[first + count] - self._before[first]) * _DOWN[begin % _STEP] * self._down[begin // _STEP])

    def same(self, one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
        """Whether ``count`` words (5 at least) from ``one`` are those from ``other``, byte by byte."""
        length = self.begin[one + count] - self.begin[one]
        equal = length == self.begin[other + count] - self.begin[other]
        # Eight bytes at each place, so that every eighth place covers a window.
        eight = np.ndarray((len(self.data),), "<u8", self.raw, strides=(1,))
        places = -(-length // 8)
        rows = np.flatnonzero(equal)
        for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(places[rows]) // _STEP)) + 1):
            if len(part):
                sizes = places[part]
                start = np.cumsum(sizes) - sizes
                at = 8 * (np.arange(sizes.sum()) - np.repeat(start, sizes))
                at = np.minimum(at, np.repeat(length[part] - 8, sizes))
                alike = eight[np.repeat(self.begin[one[part]], sizes) + at] == eight[np.repeat(self.begin[other[part]], sizes) + at]
                equal[part] = np.logical_and.reduceat(alike, start)
        return equal

    def text(self, first: int, last: int) -> bytes:
        return self.raw[self.begin[first]:self.begin[last + 1] - 1]

    def first_alike(self, windows: np.ndarray, count: int) -> np.ndarray:
        """For each window (its first word), the place in ``windows`` of the first one with the same words."""
        hashes = self.hashes(windows, count)
        order = np.argsort(hashes, kind="stable")
        opens = np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)]
        first = np.empty(len(order), np.int64)
        first[order] = order[np.flatnonzero(opens)][np.cumsum(opens) - 1]
        later = np.flatnonzero(first != np.arange(len(first)))
        wrong = later[~self.same(windows[later], windows[first[later]], count)]
        if len(wrong):
            # Different words with one hash: these few groups are told apart by their text.
            known: dict[bytes, int] = {}
            for i in np.flatnonzero(np.isin(first, first[wrong])).tolist():
                first[i] = known.setdefault(self.text(windows[i], windows[i] + count - 1), i)
        return first


def minimisers(words: Words, count: int) -> np.ndarray:
    """Smallest hash of a run in the window from each word on."""
    run = min(RUN, count)
    runs = words.hashes(np.arange(len(words.begin) - run), run)
    size, reach = 1, count - run + 1
    while 2 * size <= reach:
        runs = np.minimum(runs[:-size], runs[size:])
        size *= 2
    return np.minimum(runs[:len(runs) - reach + size], runs[reach - size:])


#: Columns of places: whether the id is null, the id, the hash of the text, the first word, the words.
_NO_ID, _ID, _COPY, _START, _COUNT = range(5)


def repeats(places: np.ndarray, texts: list[bytes], count: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """(words, row of each window, its first word there, whether it repeats an earlier one) for texts in corpus order.

    A window is not earlier than itself, even if its document comes several times.
    """
    words = Words(texts)
    windows = np.maximum(places[:, _COUNT] - count + 1, 0)
    row = np.repeat(np.arange(len(places)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    first = words.first_alike((np.cumsum(places[:, _COUNT]) - places[:, _COUNT])[row] + offset, count)
    own = places[row, :_START]
    again = (own[first] != own).any(axis=1) | ((places[row, _START] + offset)[first] != places[row, _START] + offset)
    return words, row, offset, again


def covered(places: np.ndarray, row: np.ndarray, offset: np.ndarray, count: int) -> np.ndarray:
    """Places of the words under the given windows; windows that follow each other make one place."""
    if not len(row):
        return places[:0]
    opens = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(offset) != 1)))
    found = places[row[opens]].copy()
    found[:, _START] += offset[opens]
    found[:, _COUNT] = np.diff(np.append(opens, len(row))) - 1 + count
    return found


def _sections(text: bytes, count: int) -> Iterator[tuple[int, int, bytes]]:
    """(first word, words, text) of parts of at most about ``TOGETHER`` bytes, which share no window and miss none."""
    if len(text) <= TOGETHER:
        yield 0, text.count(b" ") + 1, text
        return
    begin = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1)
    first = 0
    while first == 0 or first + count <= len(begin):
        last = max(first + count, int(np.searchsorted(begin, begin[first] + TOGETHER)))
        stop = begin[last] - 1 if last < len(begin) else len(text)
        yield first, min(last, len(begin)) - first, text[begin[first]:stop]
        first = last - count + 1


def _pack(places: np.ndarray, texts: list[bytes], buckets: int, count: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(bucket, places, compressed texts) of all windows that repeat none of these texts; no texts where one does."""
    order = np.lexsort(places.T[[_START, _COPY, _ID, _NO_ID]])
    places, texts = places[order], [texts[i] for i in order]
    words, row, offset, again = repeats(places, texts, count)
    marks = covered(places, row[again], offset[again], count)
    if len(marks):
        yield int(mixed(marks[:1, _COPY].astype(np.uint64))[0] % np.uint64(buckets)), marks.tobytes(), b""
    row, offset = row[~again], offset[~again]
    if not len(row):
        return
    begin = (np.cumsum(places[:, _COUNT]) - places[:, _COUNT])[row] + offset
    smallest = minimisers(words, count)[begin]
    opens = np.flatnonzero(np.append(True, (np.diff(begin) != 1) | (np.diff(row) != 0) | (smallest[1:] != smallest[:-1])))
    sent = places[row[opens]].copy()
    sent[:, _START] += offset[opens]
    sent[:, _COUNT] = np.diff(np.append(opens, len(row))) - 1 + count
    bucket = mixed(smallest[opens]) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    begin, bucket, sent = begin[opens][order], bucket[order], sent[order]
    start, stop = words.begin[begin].tolist(), (words.begin[begin + sent[:, _COUNT]] - 1).tolist()
    borders = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])).tolist() + [len(bucket)]
    compressor = zstandard.ZstdCompressor(level=3)
    for a, b in zip(borders, borders[1:]):
        packed = b" ".join([words.raw[i:j] for i, j in zip(start[a:b], stop[a:b])])
        yield int(bucket[a]), sent[a:b].tobytes(), compressor.compress(packed)


def _split(text: bytes, counts: np.ndarray) -> list[bytes]:
    """``text`` cut after as many words as each of ``counts`` says."""
    begin = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1)
    borders = np.append(begin, len(text) + 1)[np.append(0, np.cumsum(counts))].tolist()
    return [text[a:b - 1] for a, b in zip(borders, borders[1:])]


def repeated_passages(docs: DataFrame, count: int = WINDOW) -> DataFrame:
    """Words to take out of ``docs``: ``doc_id``, ``copy`` (hash of the text), and ``passages`` of (``start``, ``words``).

    Documents come in order of ``doc_id``, null last. Documents with the same
    id come in order of their texts' hashes, and rows alike in both are one
    document. A task first compares the windows of its own texts and only sends
    the first of equal ones on, so a passage that fills the corpus reaches its
    bucket once from each task's texts, not once from each document.
    """
    ship_package()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size * OVERLAP // TOGETHER + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, texts, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            for row in _pack(np.array(places, np.int64), texts, buckets, count):
                yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(("bucket", "places", "texts"), row)})

        for batch in batches:
            for doc_id, copy, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "copy", "text"))):
                for first, n, part in _sections(b" ".join(text.split()), count):
                    if n >= count:
                        places.append((doc_id is None, doc_id or 0, copy, first, n))
                        texts.append(part)
                        held += len(part)
                        if held >= TOGETHER:
                            yield from packed()
                            places, texts, held = [], [], 0
        if texts:
            yield from packed()

    def compare(bucket: pa.Table) -> pa.Table:
        found, places, texts = [], [], []
        for place, text in zip(bucket["places"].to_pylist(), bucket["texts"].to_pylist()):
            rows = np.frombuffer(place, np.int64).reshape(-1, 5)
            if text:
                places.append(rows)
                texts += _split(zstandard.decompress(text), rows[:, _COUNT])
            else:
                found.append(rows)
        if places:
            rows = np.concatenate(places)
            order = np.lexsort(rows.T[[_START, _COPY, _ID, _NO_ID]])
            rows = rows[order]
            _, row, offset, again = repeats(rows, [texts[i] for i in order], count)
            found.append(covered(rows, row[again], offset[again], count))
        no_id, doc_id, copy, start, words = np.concatenate(found).T
        return pa.table({"doc_id": pa.array(doc_id, mask=no_id == 1), "copy": copy, "start": start, "words": words})

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(pack, "bucket long, places binary, texts binary")
            .groupBy("bucket").applyInArrow(compare, "doc_id long, copy long, start long, words long")
            .groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "words")).alias("passages")))


def without_repeats(docs: DataFrame, count: int = WINDOW) -> DataFrame:
    """``docs`` without the words of any window of ``count`` words (5 at least) that also starts earlier.

    ``text`` is what is left, with one space between words; ``n_words`` counts
    the words before, ``n_removed`` those taken out. Both replace columns of
    those names, all other columns stay. Windows are judged on the texts as
    they come in, whole. Words are parted by ASCII white space. A null text
    becomes an empty one. Texts shorter than a window keep all their words.
    """
    if count < 5:
        raise ValueError("a window has at least 5 words")
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def keep(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.cast(pa.binary()), passages):
            words = (text.as_py() or b"").split()
            kept = words
            if own.is_valid:
                stays = np.ones(len(words), bool)
                for passage in own.as_py():
                    stays[passage["start"]:passage["start"] + passage["words"]] = False
                kept = [words[i] for i in np.flatnonzero(stays).tolist()]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind[i].type) for i in range(3)], fields=list(kind))

    marks = stored(repeated_passages(docs, count), "repeated_passages")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    found = rows.join(marks, rows["id"].eqNullSafe(marks["doc_id"]) & (rows["hash"] == marks["copy"]), "left")
    kept = found.select("doc", keep("doc.text", "passages").alias("kept"))
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return kept.select(*(F.col("kept.text") if c == "text" else F.col(f"doc.`{c}`") for c in own), "kept.n_words", "kept.n_removed")


def passage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated passages of 20 words and more: word counts, and a digest of what is left."""
    return (without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
