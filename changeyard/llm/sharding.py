"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size. The shards take turns, each claiming its best free slot, until
the table is full. A document then looks up the slot its key hashes to. All
shards get equally many slots, and when a shard joins or leaves, few
documents move between the others.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.sources.tables import read_table

#: Slots of the lookup table: a prime, well over a hundred times the number of shards.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) that holds each slot; ``slots`` is prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("name between one shard and as many as there are slots, each once")
    starts, steps = [], []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        starts.append(int.from_bytes(digest[:8], "little") % slots)
        steps.append(int.from_bytes(digest[8:], "little") % (slots - 1) + 1)
    table, free = [-1] * slots, slots
    while free:
        for shard, step in enumerate(steps):
            while table[starts[shard]] >= 0:
                starts[shard] = (starts[shard] + step) % slots
            table[starts[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place_on_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``slot`` of its ``doc_id`` and the name of the ``shard`` that holds it.

    Columns with these names are replaced. Repeated ids meet on one shard; a
    document without an id is placed by its text, and one with neither has a
    fixed slot. The broadcast table has ``slots`` rows, whatever the data.
    """
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))], "table_slot int, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    kept = [c for c in docs.columns if c.lower() not in ("slot", "shard", "table_slot")]
    return (docs.select(*kept, F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
            .join(F.broadcast(table), F.col("slot") == F.col("table_slot")).drop("table_slot"))


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, out of 256, of every document."""
    docs = read_table(spark, folder, "documents")
    return place_on_shards(docs, [f"shard-{i:05d}" for i in range(256)]).select("doc_id", "slot", "shard")
