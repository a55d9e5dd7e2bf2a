"""Removing repeated passages, against a plain version that looks every window up in a dictionary."""

import random

import numpy as np
import pytest

from changeyard.llm import passages

SCHEMA = "doc_id long, text string, start string"


def plain(rows, count):
    """{(doc_id, text): kept text} by one pass over all windows in corpus order."""
    documents = sorted({r[:2] for r in rows}, key=lambda r: (r[0] is None, r[0] or 0))
    words = {d: (d[1] or "").encode().split() for d in documents}
    first, kept = {}, {}
    for d in documents:
        own = words[d]
        gone = set()
        for at in range(len(own) - count + 1):
            if first.setdefault(tuple(own[at:at + count]), (d, at)) != (d, at):
                gone.update(range(at, at + count))
        kept[d] = (b" ".join(w for i, w in enumerate(own) if i not in gone).decode(), len(own), len(gone))
    return kept


def made_up_rows():
    """Texts that share passages, one of them in most texts, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["a", "the", "Of", "of", "ärger", "x" * 30, *(f"w{i}" for i in range(40))]
    hot = " ".join(rng.choices(vocabulary, k=45))
    rows = []
    for i in range(120):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 60)))]
        if i % 3:
            parts.append(hot)
        if i % 7 == 0 and rows:
            parts.append(rng.choice(rows)[1])
        rng.shuffle(parts)
        rows.append((i, "\t \n".join(parts), "kept"))
    return rows + [(200, None, None), (201, "", "e"), (202, " \n ", "e"), (203, "a " * 300, "loop"), (None, hot + " end", "no id"),
                   rows[5], rows[5], (204, "no break " * 12, "nbsp")]


@pytest.mark.parametrize("count", [5, 20])
def test_same_as_plain_version(spark, count):
    rows = made_up_rows()
    want = plain(rows, count)
    found = passages.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), count)
    assert found.columns == ["doc_id", "text", "start", "n_words", "n_removed"]
    left = sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in found.collect())
    assert left == sorted((str(r[0]), *want[r[:2]]) for r in rows)


def test_small_parts_and_equal_hashes_change_nothing(monkeypatch):
    """Long texts are cut into parts, and windows that only share their hash are told apart."""
    text = " ".join(random.Random(1).choices([f"w{i}" for i in range(50)], k=400)).encode()
    monkeypatch.setattr(passages, "TOGETHER", 300)
    parts = list(passages._sections(text, 20))
    windows = [first + i for first, n, part in parts for i in range(n - 19)]
    assert windows == list(range(381)) and len(parts) > 3
    assert all(part.split() == text.split()[first:first + n] for first, n, part in parts)

    words = passages.Words([text, text])
    windows = np.arange(780)
    right = words.first_alike(windows, 20)
    hashes = passages.Words.hashes
    monkeypatch.setattr(passages.Words, "hashes", lambda self, first, n: hashes(self, first, n) % np.uint64(7))
    assert (words.first_alike(windows, 20) == right).all()
    assert (right[400:] == np.arange(380)).all()


def test_hashes_do_not_depend_on_the_place(monkeypatch):
    texts = [b"one two three four five six", b"z" * 600_000, b"one two three four five six"]
    words = passages.Words(texts)
    assert words.hashes(np.array([0]), 6) == words.hashes(np.array([7]), 6)
    assert words.hashes(np.array([0]), 5) != words.hashes(np.array([1]), 5)


def test_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
