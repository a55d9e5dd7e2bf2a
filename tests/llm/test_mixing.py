"""Source mixing against a plain computation of the targets."""

import math
from collections import Counter, defaultdict

from changeyard.llm import mixing

SCHEMA = "doc_id long, text string, source string, target_source string, copies string"


def plain_targets(sizes, weights, share=1.5, ceiling=2.0):
    """Words to take from each source: sources above their ceiling are cut to it, and the rest is shared out again."""
    total, targets = share * sum(sizes.values()), {}
    weight = dict(weights)
    while weight:
        left = total - sum(targets.values())
        over = [s for s in weight if left * weight[s] / sum(weight.values()) > ceiling * sizes[s]]
        if not over:
            return targets | {s: left * w / sum(weight.values()) for s, w in weight.items()}
        for s in over:
            targets[s] = ceiling * sizes[s]
            del weight[s]
    return targets


def made_up_documents():
    """A source with most rows, small ones that reach their ceiling, one without words, a null one, and odd texts."""
    rows = [(i, "word " * (1 + i % 9), ["big", "big", "big", "Zeta", "mid", "é", None][i % 7], "x", "y") for i in range(7000)]
    return rows + [(7000, None, "big", "x", "y"), (7001, "", "empty", "x", "y"), (7002, " \t", "empty", "x", "y"),
                   (None, "one two", "mid", "x", "y"), rows[3], rows[3]]


def test_targets_and_copies(spark):
    rows = made_up_documents()
    size = {r: len((r[1] or "").split()) for r in rows}
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[2]] += size[r]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_targets(sizes, {s: [3, 1, 2][i % 3] for i, s in enumerate(order)})
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = mixing.with_copies(docs, mixing.repeating_weights([3, 1, 2])).collect()
    assert len(found) == len(rows)
    taken = defaultdict(int)
    for r in found:
        assert r.target_source == "x" and r.source_size == sizes[r.source]
        assert math.isclose(r.target, want[r.source], rel_tol=1e-9, abs_tol=1e-9)
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - want[s]) <= 0.08 * want[s] for s in sizes)
    # Reruns agree, however the rows are dealt out, and the mix repeats each document as often as said.
    again = mixing.mix_sources(docs.repartition(7), mixing.repeating_weights([3, 1, 2]))
    assert again.columns == docs.columns
    assert Counter(r.doc_id for r in again.collect()) == +Counter({k: sum(r.copies for r in found if r.doc_id == k)
                                                                   for k in {r.doc_id for r in found}})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(docs, mixing.repeating_weights([3, 1, 2])).count() == 0
