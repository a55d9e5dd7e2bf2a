"""Fingerprint likeness against the exact similarity of shingle sets."""

import random

from changeyard.llm import fingerprints
from changeyard.llm.words import ANY_WORD, hash_words


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_word_hashes():
    # Texts made up for the test; one word is longer than what is hashed at a time.
    texts = ["One two one", "", "  two", "é É", "x" * 3_000_000 + " one", "x" * 2_999_999 + "y"]
    hashes, counts = hash_words([t.encode() for t in texts], ANY_WORD)
    assert counts.tolist() == [3, 0, 1, 2, 2, 1]
    assert hashes[0] == hashes[2] == hashes[7] and hashes[1] == hashes[3]
    assert len(set(hashes.tolist())) == 6


def test_likeness_is_near_the_similarity(spark):
    draw = random.Random(4)
    rows = []
    for n in (300, 60, 2000, 40, 9):
        a = [f"w{draw.randrange(5000)}" for _ in range(n)]
        for cut in (0, n // 8, n // 3, n):
            rows.append((" ".join(a), " ".join(a[:n - cut] + [f"v{i}" for i in range(cut)])))
    rows += [("", None), ("", "one"), ("one", "One"), (None, "w " * 50_000)]
    frame = spark.createDataFrame(rows, "a string, b string")
    print_a, print_b = fingerprints.fingerprint("a"), fingerprints.fingerprint("b")
    for r in frame.select("a", "b", print_a.alias("pa"), print_b.alias("pb"), fingerprints.likeness(print_a, print_b).alias("like")).collect():
        one, two = shingles(r.a), shingles(r.b)
        assert len(r.pa) == len(r.pb) == fingerprints.BINS * fingerprints.BITS // 4
        assert (r.pa == r.pb) or one != two
        assert abs(r.like - len(one & two) / len(one | two)) < (0.1 if len(one) > 30 else 0.35)


def test_short_texts_without_a_common_shingle(spark):
    """Two to six words each; null fingerprints have no likeness."""
    rows = [(" ".join(f"a{i}_{j}" for j in range(2 + i % 5)), " ".join(f"b{i}_{j}" for j in range(2 + i // 5 % 5))) for i in range(500)]
    frame = spark.createDataFrame(rows, "a string, b string")
    found = frame.select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()
    assert max(r[0] for r in found) < 0.1
    nothing = spark.createDataFrame([(None, "00"), (None, None)], "a string, b string")
    assert [r[0] for r in nothing.select(fingerprints.likeness("a", "b")).collect()] == [None, None]
