"""The word-pair model against a plain dictionary version, and against held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeyard.llm import ngram_model


def slow_scores(train, texts):
    """(tokens, known, base, score) of each text by the textbook formulas."""
    def tokens(text):
        return [*"".join(c.lower() if c.isascii() else c for c in text or "").split(), 2]
    pairs, words = Counter(), Counter()
    for text in train:
        row = [1, *tokens(text)]
        pairs.update(zip(row, row[1:]))
        words.update(row[1:])
    n, v = sum(words.values()), len(words)
    before, follow = Counter(w for _, w in pairs), defaultdict(list)
    for (a, _), c in pairs.items():
        follow[a].append(c)
    off = [ngram_model.discounts([sum(c == k for c in table.values()) for k in (1, 2, 3, 4)]) for table in (pairs, before)]

    def less(level, c):
        return off[level][min(c, 3)]

    def alone(w):
        spared = sum(less(1, c) for c in before.values())
        return (before[w] - less(1, before[w]) + spared / (v + 1)) / len(pairs)

    def chance(a, w):
        total = sum(follow[a])
        if not total:
            return alone(w)
        return (pairs[a, w] - less(0, pairs[a, w]) + sum(less(0, c) for c in follow[a]) * alone(w)) / total

    for a in [1, *list(words)[:5]]:
        assert math.isclose(sum(chance(a, w) for w in words) + chance(a, "unknown"), 1)
    for text in texts:
        row = [1, *tokens(text)]
        yield (len(row) - 1, sum(words[w] > 0 for w in row[1:]),
               sum(math.log10((words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in row[1:]),
               sum(math.log10(chance(a, w)) for a, w in zip(row, row[1:])))


@pytest.mark.parametrize("shard_documents,counted", [(8192, 3_000_000), (20, 500)])
def test_scores_equal_the_formulas(spark, monkeypatch, shard_documents, counted):
    monkeypatch.setattr(ngram_model, "SHARD_DOCUMENTS", shard_documents)
    monkeypatch.setattr(ngram_model, "COUNTED_WORDS", counted)
    draw = random.Random(6)
    # Made-up sentences in which each word leads to a few others.
    texts = []
    for _ in range(150):
        word, row = 1, []
        for _ in range(draw.randrange(1, 40)):
            word = (word * 7 + draw.choice([1, 1, 1, 2, 3, draw.randrange(90)])) % 97
            row.append(f"W{word}" if draw.random() < 0.2 else f"w{word}")
        texts.append(" ".join(row))
    texts += ["", None, "é É", texts[0], texts[0], "word " * 5000]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = ngram_model.learn(frame.where("doc_id % 3 < 2"))
    found = frame.select("doc_id", ngram_model.text_probability("text", model).alias("p")).collect()
    wanted = list(slow_scores([t for i, t in enumerate(texts) if i % 3 < 2], texts))
    for r in found:
        assert tuple(r.p) == pytest.approx(wanted[r.doc_id])
    held_out = [r.p for r in found if r.doc_id % 3 == 2 and r.doc_id < 150]
    assert sum(p.score for p in held_out) > sum(p.base_score for p in held_out)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([("a b",), (None,)], "text string")
    model = ngram_model.learn(frame.limit(0))
    assert [r.p.score for r in frame.select(ngram_model.text_probability("text", model).alias("p")).collect()] == [0, 0]


def test_files_keep_pair_counts_beyond_32_bits(tmp_path):
    hashes, counts = np.array([3, 2**63 + 1], np.uint64), np.array([1, 2**32 + 5])
    path = ngram_model.write_arrays(tmp_path.as_uri(), hashes, counts)
    stored = ngram_model.map_arrays(path, ngram_model.PAIR_ARRAYS)
    assert [a.tolist() for a in stored] == [hashes.tolist(), counts.tolist()]
