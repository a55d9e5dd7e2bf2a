"""Grouping the spellings of a word: forms that differ by one letter from a much more frequent one.

Comparing all words with each other is out of the question, and so is listing
all words that are one edit away, because there are too many letters. Letters
are therefore hashed to a few symbols. The full one-edit neighbourhood of such a
reduced word is small, and it is joined to the reduced words of the vocabulary.
What meets there is then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.shared import stored
from changeyard.llm.words import mixed

#: Symbols that letters are reduced to.
SYMBOLS = 4
#: Numbers a task computes at a time.
AT_ONCE = 1 << 20
#: Letters of Latin scripts.
LETTERS = r"[A-Za-zÀ-ÿ]+"

_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 2**64)


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in the texts, with A-Z in lower case. Null texts have none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", upper, lower), F.lit(LETTERS), F.lit(0))).alias("word"))


def _powers(base: int, n: int) -> np.ndarray:
    row = np.full(n, base, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


def reduced_keys(codes: np.ndarray, neighbours: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) of the reduced form of each word, or of all reduced words at most one edit away from it.

    ``codes`` has the code points of one word in each row. A key is a number
    for a reduced word. The neighbours of one word are all different, so that
    no pair is found twice but by the rare chance of equal keys.
    """
    rows, length = codes.shape
    numbers = np.arange(rows)
    symbols = mixed(codes.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
    up = _powers(_BASE, length + 1)
    before = np.zeros((rows, length + 1), np.uint64)
    np.cumsum(symbols * up[:length], axis=1, out=before[:, 1:])
    whole = before[:, -1]
    yield numbers, whole
    if not neighbours:
        return
    after = whole[:, None] - before
    # Out of a run of equal symbols, taking away or adding any one gives the same word.
    changes = np.ones((rows, length), bool)
    changes[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    row, at = np.nonzero(changes)
    yield row, before[row, at] + after[row, at + 1] * np.uint64(_UNDO)
    for symbol in range(1, SYMBOLS + 1):
        symbol = np.uint64(symbol)
        row, at = np.nonzero(symbols != symbol)
        yield row, whole[row] + (symbol - symbols[row, at]) * up[at]
        fits = np.ones((rows, length + 1), bool)
        fits[:, 1:] = symbols != symbol
        row, at = np.nonzero(fits)
        yield row, before[row, at] + symbol * up[at] + after[row, at] * np.uint64(_BASE)


def _with_keys(words: DataFrame, neighbours: bool) -> DataFrame:
    """``words`` (``word``, ``n``) once for each key of :func:`reduced_keys`."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch["word"].to_pylist(), object)
            lengths = np.array([len(t) for t in texts])
            for length in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == length)
                step = max(1, AT_ONCE // (length + 1))
                for part in (same[i:i + step] for i in range(0, len(same), step)):
                    codes = np.frombuffer("".join(texts[part]).encode("utf-32-le"), np.uint32).reshape(-1, length)
                    own = batch.take(pa.array(part))
                    for row, key in reduced_keys(codes, neighbours):
                        found = own.take(pa.array(row))
                        yield pa.RecordBatch.from_arrays([found["word"], found["n"], pa.array(key.view(np.int64))], names=["word", "n", "key"])

    return words.mapInArrow(keys, "word string, n long, key long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: all pairs of ``vocabulary`` (``word``, ``n``) that differ by exactly one letter, both ways."""
    known = _with_keys(vocabulary, False).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (_with_keys(vocabulary, True).drop("n").join(known.hint("shuffle_hash"), "key")
            .where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "near", "near_n"))


def group_spellings(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row for each distinct word, with the more frequent word it is a spelling of.

    ``words`` has a ``word`` for each time one occurs; other columns are ignored,
    as are nulls and words that are shorter than ``least_length`` letters or
    occur less than ``least_count`` times. ``n`` counts a word, ``n_near`` the
    words that differ from it by one inserted, deleted or replaced letter. Its
    ``form`` is the most frequent of these (ties: the first by code points),
    if that is at least ``ratio`` times (over 1) as frequent as the word itself, and else
    null; ``form_n`` counts it. ``root`` is where the forms of forms end.
    """
    counted = (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least_count))
    vocabulary = stored(counted, "vocabulary")
    nearest = (near_words(vocabulary).groupBy("word")
               .agg(F.count_distinct("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most")))
    form = F.when(-F.col("most.less") >= ratio * F.col("n"), F.col("most.near"))
    spellings = stored(vocabulary.join(nearest, "word", "left").withColumn("form", form)
                       .select("word", "form", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(F.col("form").isNotNull(), -F.col("most.less")).alias("form_n")), "spellings")
    # Each step doubles how far a link reaches. Counts grow along the links, so they end.
    links = spellings.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_links")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return (spellings.join(links.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
