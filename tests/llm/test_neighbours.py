"""Vector search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from changeyard.llm import neighbours


@pytest.mark.parametrize("shard,scaled", [(10_000, False), (700, True)])
def test_recall(spark, monkeypatch, shard, scaled):
    monkeypatch.setattr(neighbours, "SHARD", shard)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 24)).astype(np.float32)
    if scaled:
        vectors *= rng.uniform(0.1, 3, (2000, 1)).astype(np.float32)
    vectors[100:160] = vectors[99]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0]), (None, [1.0] * 24)]
    frame = spark.createDataFrame(rows + [(*o, "x") for o in odd], "vec_id long, embedding array<float>, shard string")
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(frame, "vec_id % 20 = 0", 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert sorted(found) == list(range(0, 2000, 20))
    hits = 0
    for query, near in found.items():
        scores = (vectors.astype(float) * vectors[query].astype(float)).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(2000), -scores))[:10].tolist()
        hits += len(set(best) & {i for i, _ in near})
        assert all(s == pytest.approx(scores[i], rel=1e-12) for i, s in near) and len(near) == 10
    assert hits / 1000 > 0.95
    assert [i for i, _ in found[120]] == [99, *range(100, 109)] or scaled


@pytest.mark.parametrize("groups", [0, 100])
def test_recall_on_a_full_shard(groups):
    """Random directions of mixed lengths, and tight groups of similar vectors."""
    rng, size = np.random.default_rng(3), neighbours.SHARD
    vectors = rng.normal(size=(size, 64))
    if groups:
        vectors = rng.normal(size=(groups, 64))[rng.integers(0, groups, size)] + 0.1 * vectors
    else:
        vectors *= rng.uniform(0.1, 3, (size, 1))
    shard = neighbours.Shard(vectors, [[i] for i in range(size)])
    queries = np.arange(0, size, 40)
    found = {(q, i) for q, i, _ in shard.search(queries.tolist(), vectors[queries], 20)}
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    best = {(q, i) for q, near in zip(queries.tolist(), np.argsort(-scores, axis=1)[:, :20].tolist()) for i in near}
    assert len(found & best) / len(best) > 0.9


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest_vectors(frame, "vec_id = 0").collect()] == [(0, 1, 1, 4.0)]
    assert neighbours.nearest_vectors(frame.limit(0), "vec_id = 0").collect() == []
    assert neighbours.nearest_vectors(frame.limit(1), "vec_id = 0").collect() == []
