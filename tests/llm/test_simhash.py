"""SimHash groups against a brute-force search over all pairs."""

import numpy as np
import pytest
import xxhash

from changeyard.llm import simhash


def slow_fingerprint(text, words=4):
    tokens = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, distance):
    """Smallest reachable value for each value."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in root:
        for b in root:
            if a < b and (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in root}


# Texts made up for the test.
LONG = " ".join(f"w{i % 613}" for i in range(40_000))
TEXTS = ["", None, "  \n", "One", "one", "one two three four", "a b c d e f", "É b É b É b", LONG, LONG + " x", LONG]


def test_fingerprint_matches_definition():
    for text in TEXTS:
        assert simhash.fingerprint((text or "").encode(), 4) == slow_fingerprint(text)


def near_values(n, seed=3):
    """Random fingerprints with chains of neighbours a few bits apart."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**64, n, np.uint64).tolist()
    for v in values[:n // 4]:
        for _ in range(rng.integers(1, 5)):
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                v ^= 1 << int(bit)
            values.append(v)
    return sorted(set(values))


@pytest.mark.parametrize("distance", [4, 7])
def test_groups_equal_brute_force(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "LEAF", 60)
    monkeypatch.setattr(simhash, "LEAF_SAMPLE", 2)
    values = near_values(500)
    frame = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    found = simhash.with_components(frame, distance).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.group, set()).add(r.fingerprint % 2**64)
    wanted = {}
    for v, root in slow_groups(values, distance).items():
        wanted.setdefault(root, set()).add(v)
    assert len(found) == len(values)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_trees_grow_from_a_small_part(spark):
    sample, share = simhash.tree_sample(spark.range(20_000).selectExpr("id as fingerprint"))
    assert 0 < len(sample) < 1000 and share < 0.05


def test_documents(spark):
    rows = [(10 + i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "one", "x"), (13, "One", "y"), (None, "lone some", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `group` string")
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[11, "0" * 16] == found[12, "0" * 16] == 10
    assert found[14, f"{slow_fingerprint('one'):016x}"] == 13
    assert found[20, f"{slow_fingerprint(LONG):016x}"] == 18
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for c in found.values() if c is not None})
    assert ids.count(None) == 1
    assert simhash.near_duplicates(docs.limit(0)).collect() == simhash.drop_near_duplicates(docs.limit(0)).collect() == []
