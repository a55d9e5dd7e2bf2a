"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the document's word
shingles. Fingerprints that differ in few bits are linked. Vantage-point
trees find all links: a tree splits fingerprints by their Hamming distance
from a vantage point, and what lies so near the border that it could link
across goes to both sides. Over all 64 bits most distances are alike and
nearly everything lies near the border. So each tree looks at one third of
the bits, where a linked pair must differ by no more than a third of the
distance in at least one of the three.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from changeyard.llm.shared import stored
from changeyard.sources.tables import read_table

#: Trees, each over its own part of the bits.
TREES = 3
#: Part of the fingerprints from which the trees are grown, and how many at most, about. All are then sent down the trees.
SAMPLE_SHARE, TREE_SAMPLE = 0.02, 200_000
#: Fingerprints that one leaf should hold.
LEAF = 2_000
#: Fewest sampled fingerprints by which a leaf is split off.
LEAF_SAMPLE = 16

_BYTE_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, words: int) -> int:
    """SimHash over shingles of ``words`` words, repeats included; a shorter text is one shingle, none gives 0."""
    data = b" ".join(text.lower().split())
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(data)]
    spans = zip(starts, ends[words - 1:] or ends[-1:])
    hashes = np.array([xxhash.xxh64_intdigest(data[a:b], 42) for a, b in spans], np.uint64)
    # Eight bits of a hash at a time are counted in the eight bytes of one number, for up to 255 hashes.
    ones = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), 255 * 64):
        part = hashes[at:at + 255 * 64]
        lanes = (part[:, None] >> np.arange(8, dtype=np.uint64)) & _BYTE_LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(part), 255), axis=0)
        ones += sums.view(np.uint8).reshape(len(sums), 8, 8).sum(axis=0, dtype=np.int64)
    set_bits = (ones * 2 > len(hashes)).T.ravel()
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little")


def simhash(text: str, words: int):
    """Column with the fingerprint of a text column as a signed 64-bit number; null counts as empty."""
    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def grow(sample: np.ndarray, reach: int, share: float, part: np.uint64, rng: np.random.Generator):
    """A tree node ``(vantage, radius, inside, outside)``, or None for a leaf.

    ``share`` is the part of the sample that a leaf may hold.
    """
    if len(sample) <= max(share, LEAF_SAMPLE):
        return None
    vantage = rng.choice(sample)
    distances = np.bitwise_count((sample ^ vantage) & part).astype(np.int64)
    radius = int(np.median(distances)) - (reach + 1) // 2
    inside, outside = sample[distances <= radius + reach], sample[distances > radius]
    if max(len(inside), len(outside)) == len(sample):
        return None
    return vantage, radius, grow(inside, reach, share, part, rng), grow(outside, reach, share, part, rng)


def route(node, values: np.ndarray, reach: int, part: np.uint64, leaf: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf number, values) for every leaf where a value could meet one within ``reach``.

    Of two values within ``reach``, either both are at most radius + reach
    from the vantage point, or both are farther than the radius.
    """
    if not len(values):
        return
    if node is None:
        yield leaf, values
        return
    vantage, radius, inside, outside = node
    distances = np.bitwise_count((values ^ vantage) & part).astype(np.int64)
    yield from route(inside, values[distances <= radius + reach], reach, part, 2 * leaf)
    yield from route(outside, values[distances > radius], reach, part, 2 * leaf + 1)


def leaf_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of linked values: each value that has links, and the smallest of its group, but for that itself."""
    left, members, roots = np.unique(values), [], []
    while len(left):
        group, edge, left = [left[:1]], [left[0]], left[1:]
        while edge and len(left):
            near = np.bitwise_count(left ^ edge.pop()) <= distance
            if near.any():
                group.append(left[near])
                edge += left[near].tolist()
                left = left[~near]
        if len(group) > 1:
            members.append(np.concatenate(group[1:]))
            roots.append(np.full(len(members[-1]), group[0][0]))
    none = [np.zeros(0, values.dtype)]
    return np.concatenate(members or none), np.concatenate(roots or none)


def tree_sample(distinct: DataFrame) -> tuple[np.ndarray, float]:
    """(sorted sample of the fingerprints, the share of them that it holds); the hash picks the same on every run."""
    share = min(SAMPLE_SHARE, TREE_SAMPLE / max(distinct.count(), 1))
    picked = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    return np.sort(picked.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)), share


def linked_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (``member``, ``root``) that join all fingerprints within ``distance`` bits into their groups.

    ``distinct`` has a column ``fingerprint`` without repeats.
    """
    reach = distance // TREES
    sample, share = tree_sample(distinct)
    bits = np.array_split(np.arange(64), TREES)
    parts = [np.uint64(sum(1 << int(b) for b in own)) for own in bits]
    trees = [grow(sample, reach, LEAF * share, part, np.random.default_rng(7)) for part in parts]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for number, (tree, part) in enumerate(zip(trees, parts)):
                for leaf, own in route(tree, values, reach, part):
                    yield pa.RecordBatch.from_pydict({
                        "tree": np.full(len(own), number), "leaf": np.full(len(own), leaf),
                        "fingerprint": own.view(np.int64)})

    def link(group: pa.Table) -> pa.Table:
        members, roots = leaf_links(group["fingerprint"].to_numpy().view(np.uint64), distance)
        return pa.table({"member": members.view(np.int64), "root": roots.view(np.int64)})

    return (distinct.mapInArrow(send, "tree long, leaf long, fingerprint long")
            .groupBy("tree", "leaf").applyInArrow(link, "member long, root long").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest member reachable over ``links`` (``member``, ``root``): one row for each other member.

    Every round ties all neighbours of a value to the smallest among them,
    first the larger neighbours and then the smaller ones, until nothing
    changes. The number of rounds grows with the logarithm of the longest chain.
    """
    def tied(pairs: DataFrame, center: str, other: str, larger_only: bool) -> DataFrame:
        pairs = pairs.select(F.col(center).alias("center"), F.col(other).alias("other"))
        lowest = pairs.groupBy("center").agg(F.least("center", F.min("other")).alias("low"))
        joined = pairs.join(lowest, "center")
        if larger_only:
            return joined.where("other > center").select(F.col("other").alias("member"), F.col("low").alias("root"))
        return (joined.select(F.col("other").alias("member"), F.col("low").alias("root"))
                .union(lowest.select("center", "low")).where("member > root"))

    checksum, last = [F.count("*"), F.sum(F.xxhash64("member", "root").cast("decimal(38,0)"))], None
    current = stored(links.select(F.greatest("member", "root").alias("member"), F.least("member", "root").alias("root"))
                     .where("member > root").distinct(), "links")
    while (state := current.agg(*checksum).first()) != last:
        last = state
        both = current.union(current.select("root", "member"))
        larger = tied(both, "member", "root", larger_only=True)
        current = stored(tied(larger, "member", "root", larger_only=False).distinct(), "links")
    return current


def with_components(marked: DataFrame, distance: int) -> DataFrame:
    """``marked`` with ``group``, the smallest fingerprint reachable over links of at most ``distance`` bits.

    ``marked`` has a column ``fingerprint`` (see :func:`simhash`) and is read several times.
    """
    distinct = marked.select("fingerprint").distinct()
    roots = components(linked_fingerprints(distinct, distance)).select(
        F.col("member").alias("linked_fingerprint"), "root")
    return (marked.join(roots, F.col("fingerprint") == F.col("linked_fingerprint"), "left")
            .withColumn("group", F.coalesce("root", "fingerprint")).drop("linked_fingerprint", "root"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of its group.

    One row for each row of ``docs``. Null and blank texts have fingerprint
    zero and are linked like any other. A group without any id has none.
    """
    marked = stored(docs.select("doc_id", simhash("text", words).alias("fingerprint")), "fingerprints")
    grouped = with_components(marked, distance)
    smallest = grouped.groupBy(F.col("group").alias("own_group")).agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, F.col("group") == F.col("own_group"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest ``doc_id``.

    Rows without an id stay only where their whole group has none.
    """
    marked = stored(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row"),
                                simhash("text", words).alias("fingerprint")), "marked_documents")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    keep = (with_components(marked.select("row", "document.doc_id", "fingerprint"), distance)
            .groupBy("group").agg(first.alias("first")).select("first.row"))
    return marked.join(keep, "row", "left_semi").select("document.*")


def near_duplicate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
