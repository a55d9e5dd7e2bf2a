"""Placement on shards: even, stable, and the same for equal ids."""

from collections import Counter

import pytest

from changeyard.llm import sharding

NAMES = [f"s{i}" for i in range(10)]


def plain_table(shards, slots):
    """The table as its rule says it: in turn, each shard takes the first free slot of its own order of all slots."""
    orders = []
    for name in shards:
        digest = sharding.blake2b(name.encode(), digest_size=16).digest()
        start, step = (int.from_bytes(half, "little") for half in (digest[:8], digest[8:]))
        orders.append([(start + i * (step % (slots - 1) + 1)) % slots for i in range(slots)])
    assert all(len(set(order)) == slots for order in orders)
    table = {}
    while len(table) < slots:
        for shard, order in enumerate(orders):
            if len(table) < slots:
                table[next(slot for slot in order if slot not in table)] = shard
    return [table[slot] for slot in range(slots)]


def test_table_follows_the_rule():
    assert sharding.lookup_table(NAMES, 503) == plain_table(NAMES, 503)
    counts = Counter(sharding.lookup_table(NAMES, 10_007)).values()
    assert max(counts) - min(counts) <= 1
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"], 7)


def test_few_slots_move_when_a_shard_leaves():
    before, after = (sharding.lookup_table(names, 10_007) for names in (NAMES, NAMES[:-1]))
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 10_007


def test_documents(spark):
    rows = [(i, "t", "old") for i in range(2000)] + [(5, "other text", "old"), (None, "a", ""), (None, "a", ""), (None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.place_on_shards(docs, NAMES, 10_007).collect()
    table = sharding.lookup_table(NAMES, 10_007)
    assert len(found) == len(rows) and all(r.shard == NAMES[table[r.slot]] for r in found)
    assert len({r.shard for r in found if r.doc_id == 5}) == len({r.slot for r in found if r.text == "a"}) == 1
    counts = Counter(r.shard for r in found)
    assert len(counts) == 10 and max(counts.values()) < 2 * min(counts.values())
    assert sharding.place_on_shards(docs.limit(0), NAMES, 10_007).count() == 0
