"""Hard negatives against a plain search over all rows."""

import math
import random

import numpy as np

from changeyard.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, block int"


def plain(rows, is_anchor):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]

    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    found = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-score(vector, v), i, other) for i, v, other in rows if i != anchor)
        for least, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 80 * -least <= 100 * -s <= 100 * -least]
            found += [(anchor, positive, rank, i, -least, s) for rank, (i, s) in enumerate(near[:5], 1)]
    return sorted(found)


def test_same_as_plain_search(spark, monkeypatch):
    """Several blocks, ties through repeated vectors, negative scores, and rows that take no part."""
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    monkeypatch.setattr(negatives, "CANDIDATES", 70)
    rng = random.Random(3)
    rows = []
    for i in range(400):
        vector = rng.choice(rows)[1] if i % 9 == 8 else [rng.gauss(0.2 if i % 3 else -0.1, 0.3) for _ in range(7)]
        rows.append((i, vector, 9 if i == 30 else rng.randrange(3)))
    odd = [(500, None, 1), (510, [0.1] * 6 + [None], 1), (520, [0.1] * 6 + [math.inf], 1), (530, [0.1] * 6 + [math.nan], 1),
           (540, [0.1] * 7, None), (None, [0.1] * 7, 1), (550, [], 1), (560, [0.1] * 3, 1), (570, [1e30] * 7, 1)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:30]], SCHEMA).repartition(4)
    found = negatives.hard_negatives(df, "vec_id % 10 = 0")
    want = plain(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, "vec_id % 10 = 0").count() == 0
    one = spark.createDataFrame([(1, [0.5], 1, "", 0), (2, [0.5], 2, "", 0)], SCHEMA)
    assert negatives.hard_negatives(one, "vec_id % 10 = 0").count() == 0
    assert negatives.hard_negatives(one, "vec_id = 1").count() == 0


def test_strassen_product():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**40, 2**40, (131, 257)), rng.integers(-2**12, 2**12, (257, 195))
    assert (negatives.multiply(a, b) == a @ b).all()
