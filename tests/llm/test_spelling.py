"""Spelling groups against a plain comparison of all words."""

import random
from collections import Counter

from changeyard.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:] and len(b) - len(a) <= 1


def plain(words):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if n >= 3 and len(w) >= 5}
    form, rows = {}, []
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        form[w] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows.append([w, form[w], w, n, len(near), counts.get(form[w])])
    for row in rows:
        while form[row[2]]:
            row[2] = form[row[2]]
    return sorted(map(tuple, rows))


def test_same_as_plain_comparison(spark):
    rng = random.Random(2)
    letters = "abéz"
    words = [None, "", "abc", "x" * 3000, "x" * 2999, "𝒳bcde", "abcde"] * 3 + ["x" * 2999] * 9
    for size in (4, 5, 6, 7, 30):
        for _ in range(90):
            words += ["".join(rng.choices(letters, k=size))] * rng.choice([1, 2, 3, 4, 8, 9, 20, 50])
    # A chain of forms, each more frequent than the one before.
    for at in range(7):
        words += ["q" * 12 + "r" * at] * (3 * 2 ** at)
    df = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n long, root string").repartition(5)
    found = spelling.group_spellings(df)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain(words)
    assert sorted(map(tuple, found.collect())) == want
    assert ("q" * 12, "q" * 12 + "r", "q" * 12 + "r" * 6, 3, 1, 6) in want


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, Éa×b9CĀd", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string")
    found = [r.word for r in spelling.letter_runs(docs).collect()]
    assert found == ["don", "t", "stop", "Éa×b", "c", "d"]


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).count() == 0
