"""Toxicity: exact nearest examples, and accuracy on held-out documents."""

import random

import numpy as np
import pytest

from changeyard.llm import toxicity
from changeyard.streaming.runner import use_rocksdb_state


def made_up_documents(n, seed):
    """Made-up texts; one in five holds words of a small rude vocabulary."""
    draw = random.Random(seed)
    rude = ["oaf", "twit", "git", "lout", "dolt"]
    rows = []
    for i in range(n):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(3, 80))]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(rude).upper() + "!")
        rows.append((i, " ".join(words), toxic))
    return rows


def test_search_equals_brute_force():
    rng = np.random.default_rng(2)
    rows = []
    for i in range(700):
        terms = np.unique(rng.integers(0, 30, rng.integers(0, 6)))
        rows.append(type("Row", (), {"doc_id": i, "toxic": i % 2, "terms": terms.tolist(), "counts": [1 + i % 3] * len(terms)}))
    index = toxicity.build_index(np.arange(30, dtype=np.uint64), rows)
    dense = np.zeros((len(index.ids), 30))
    by_id = {r.doc_id: r for r in rows}
    for e, i in enumerate(index.ids.tolist()):
        dense[e, by_id[i].terms] = index.vector((np.array(by_id[i].terms), np.array(by_id[i].counts)))
    for r in rows[:200]:
        if r.terms:
            query = index.vector((np.array(r.terms), np.array(r.counts)))
            cosines = dense[:, r.terms] @ query
            best = np.lexsort((index.place, -cosines.round(9)))[:toxicity.NEAREST]
            found, scores = index.nearest(np.array(r.terms), query)
            assert found.tolist() == [b for b in best.tolist() if cosines[b] > 0] and np.allclose(scores, cosines[found])


def test_blocks_of_other_examples_are_skipped():
    """Made-up examples in four languages of 40 words: a text is compared with those of its own, and finds the same ones."""
    rng = np.random.default_rng(5)
    rows = [toxicity.Example(i, i % 2, *np.unique(i % 4 * 40 + rng.zipf(1.3, 30) % 40, return_counts=True)) for i in range(4000)]
    index = toxicity.build_index(np.arange(160, dtype=np.uint64), rows)
    queries = [(r.terms, index.vector((r.terms, r.counts))) for r in rows[:100]]
    cosines, found = index.cosines(queries), index.all_nearest(queries)
    assert (cosines < 0).mean() > 0.5
    dense = np.zeros((4000, 160))
    for example, doc_id in enumerate(index.ids):
        dense[example, rows[doc_id].terms] = index.vector((rows[doc_id].terms, rows[doc_id].counts))
    for (terms, vector), (best, _) in zip(queries, found):
        every = (dense[:, terms] @ vector).round(9)
        assert best.tolist() == np.lexsort((index.place, -every))[:toxicity.NEAREST].tolist()


def test_held_out_accuracy(spark):
    rows = made_up_documents(1500, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (-1, "", "x"), (-2, "lout " * 90_000, "x")],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i % 2] + [(0, None), (None, 1), (10**6, 1)] * 2
                                   + [(i, int(t)) for i, _, t in rows if i % 10 == 0], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity.with_scores(docs, toxicity.learn(docs, labels)).collect()}
    held_out = [(found[i].score >= toxicity.THRESHOLD, t) for i, _, t in rows if i % 2 == 0 and i % 10]
    assert np.mean([a == b for a, b in held_out]) > 0.98
    assert all(found[i].score >= toxicity.THRESHOLD and found[i].evidence for i, _, t in rows if t)
    assert found[None].score == found[-1].score < 0.1 and found[-2].score > 0.5


def test_every_telling_word_counts(spark):
    # Made-up texts: 90 rude words, each in six toxic examples.
    rows = [(i, f"w{i} w{i % 7} " + f"rude{i % 90}" * (i < 540), int(i < 540)) for i in range(2500)]
    examples = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"),
                              spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int"))
    docs = spark.createDataFrame([(i, f"rude{i}") for i in range(90)], "doc_id long, text string")
    assert all(r.toxicity.score > 0.5 and r.toxicity.evidence for r in toxicity.with_scores(docs, examples).collect())


def test_all_words_find_examples(spark):
    # Made-up texts; one rude word stands in a single toxic example.
    rows = [*made_up_documents(300, 4), (300, "w1 w2 blighter", True)]
    examples = toxicity.learn(spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string"),
                              spark.createDataFrame([(i, int(t)) for i, _, t in rows], "doc_id long, toxic int"))
    docs = spark.createDataFrame([(1, rows[1][1]), (2, "Blighter!")], "doc_id long, text string")
    plain, rude = (r.toxicity for r in toxicity.with_scores(docs, examples).orderBy("doc_id").collect())
    assert plain.evidence[0] == 1 and len(plain.evidence) == toxicity.NEAREST and plain.score < toxicity.THRESHOLD
    assert rude.evidence == [300] and rude.score > toxicity.THRESHOLD


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_without_two_kinds_of_labels(spark, labels):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    examples = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(0 <= r.toxicity.score <= 1 for r in toxicity.with_scores(docs, examples).collect())


def test_after_a_stream_job(spark, tmp_path):
    """Stream jobs set the session up for their processors; scoring still works then."""
    use_rocksdb_state(spark)
    docs = spark.createDataFrame([(i, f"word{i % 3} oaf") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, toxic int")
    assert toxicity.with_scores(docs, toxicity.learn(docs, labels)).count() == 9
