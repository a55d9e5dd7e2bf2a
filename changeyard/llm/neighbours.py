"""Nearest vectors by inner product, through pruned neighbour graphs.

Vectors are dealt into shards, each small enough for one task. A shard links
every vector to a few others: greedy searches propose neighbours, and a
neighbour is dropped if another one already leads towards it. Queries walk
the graphs of every shard with a beam, and their best finds are merged.

A shard has two graphs. One links a vector to those of large inner product
with it, which is where a query like it wants to go. Groups of similar vectors
can be cut off from each other there, so the other one links by distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.sources.tables import read_table
from changeyard.workspace import ship_package

#: Vectors of one shard, about.
SHARD = 8192
#: Vectors that a query keeps in view.
QUERY_BEAM = 128
#: Searches that run side by side.
SIDE_BY_SIDE = 256


class Links(NamedTuple):
    """How a graph is linked.

    ``degree`` neighbours are kept for each vector. One is dropped if another is
    ``relaxed`` times nearer to it than the vector itself. Searches for
    neighbours keep ``beam`` vectors in view.
    """

    degree: int
    relaxed: float
    beam: int


BY_PRODUCT, BY_DISTANCE = Links(32, 2.0, 48), Links(16, 1.0, 32)


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest points that a walk from point 0 finds for each query, nearest first; -1 where fewer."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [0, -1]] = True
    ids = np.full((len(queries), beam), -1)
    ids[:, 0] = 0
    far = np.full(ids.shape, np.inf, np.float32)
    far[:, 0] = ((points[0] - queries) ** 2).sum(axis=1)
    done = ids < 0
    while len(active := rows[~done.all(axis=1)]):
        step = np.argmin(np.where(done[active], np.inf, far[active]), axis=1)
        done[active, step] = True
        near = graph[ids[active, step]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        distance = ((points[near] - queries[active, None]) ** 2).sum(axis=2)
        all_ids = np.concatenate([ids[active], np.where(fresh, near, -1)], axis=1)
        all_far = np.concatenate([far[active], np.where(fresh, distance, np.inf)], axis=1)
        all_done = np.concatenate([done[active], ~fresh], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        ids[active], far[active], done[active] = (np.take_along_axis(a, best, axis=1) for a in (all_ids, all_far, all_done))
    return ids


def prune(points: np.ndarray, origins: np.ndarray, rows: np.ndarray, candidates: np.ndarray, links: Links) -> np.ndarray:
    """Diverse neighbours near the origin of each of ``rows``, out of its candidates (-1 for none)."""
    candidates = np.sort(np.where(candidates == rows[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    vectors, own = points[candidates], np.arange(len(rows))
    distance = ((vectors - origins[rows, None]) ** 2).sum(axis=2)
    left = np.where(candidates < 0, np.inf, distance)
    chosen = np.full((len(rows), links.degree), -1)
    for place in range(links.degree):
        best = np.argmin(left, axis=1)
        found = np.isfinite(left[own, best])
        if not found.any():
            break
        chosen[found, place] = candidates[own, best][found]
        detour = ((vectors - vectors[own, best][:, None]) ** 2).sum(axis=2) * links.relaxed ** 2
        left[(detour <= distance) & found[:, None]] = np.inf
        left[own, best] = np.inf
    return chosen


def build_graph(points: np.ndarray, origins: np.ndarray, links: Links) -> np.ndarray:
    """Neighbours of every point, in rows padded with -1: points near its origin. The points come in random order."""
    graph = np.full((len(points), links.degree), -1)

    def link(rows: np.ndarray, known: int) -> None:
        for at in range(0, len(rows), SIDE_BY_SIDE):
            part = rows[at:at + SIDE_BY_SIDE]
            proposed = beam_search(points[:known], graph[:known], origins[part], links.beam)
            graph[part] = prune(points, origins, part, np.concatenate([proposed, graph[part]], axis=1), links)
        # Links also run back, nearest first, as far as the other end has room for them.
        start, slot = np.nonzero(graph[rows] >= 0)
        start, end = rows[start], graph[rows[start], slot]
        order = np.lexsort((((points[start] - origins[end]) ** 2).sum(axis=1), end))
        start, end = start[order], end[order]
        ends, first, counts = np.unique(end, return_index=True, return_counts=True)
        rank = np.arange(len(end)) - np.repeat(first, counts)
        back = np.full((len(ends), links.degree), -1)
        kept = rank < links.degree
        back[np.repeat(np.arange(len(ends)), counts)[kept], rank[kept]] = start[kept]
        for at in range(0, len(ends), SIDE_BY_SIDE):
            part = ends[at:at + SIDE_BY_SIDE]
            graph[part] = prune(points, origins, part, np.concatenate([graph[part], back[at:at + SIDE_BY_SIDE]], axis=1), links)

    size = min(len(points), SIDE_BY_SIDE)
    graph[:size] = prune(points, origins, np.arange(size), np.tile(np.arange(size), (size, 1)), links)
    while size < len(points):
        grown = min(len(points), 2 * size)
        link(np.arange(size, grown), size)
        size = grown
    link(np.arange(len(points)), len(points))
    return graph


class Shard:
    """The searchable vectors of one shard, each with the smallest ids that carry it."""

    def __init__(self, vectors: np.ndarray, ids: list[list[int]]):
        self.vectors, self.ids = vectors, ids
        # One more dimension makes all vectors equally long; then the nearest has the largest inner product.
        norms = (vectors ** 2).sum(axis=1)
        self.points = np.column_stack([vectors, np.sqrt(norms.max() - norms)]).astype(np.float32)
        self.graphs = [build_graph(self.points, self.as_queries(vectors), BY_PRODUCT),
                       build_graph(self.points, self.points, BY_DISTANCE)]

    def as_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Places to search from: scaled to the length of the points, so that single precision is enough for any vector."""
        scaled = vectors * (np.linalg.norm(self.points[0]) / np.linalg.norm(vectors, axis=1, keepdims=True))
        return np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32)

    def search(self, query_ids: list[int], queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        for at in range(0, len(queries), SIDE_BY_SIDE):
            part = queries[at:at + SIDE_BY_SIDE]
            places, beam = self.as_queries(part), max(QUERY_BEAM, 2 * k)
            found = np.concatenate([beam_search(self.points, graph, places, beam) for graph in self.graphs], axis=1)
            for query_id, query, near in zip(query_ids[at:at + SIDE_BY_SIDE], part, found):
                near = np.unique(near[near >= 0])
                scores = (self.vectors[near] * query).sum(axis=1)
                hits = sorted((-s, i) for s, n in zip(scores.tolist(), near.tolist()) for i in self.ids[n] if i != query_id)
                yield from ((query_id, i, -s) for s, i in hits[:k])


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has a unique ``vec_id`` and ``embedding``; ``is_query`` is a
    condition on ``vec_id``. A query does not find itself. Ties go to the
    smaller id. Rows without an id take no part, nor do vectors that are null,
    zero, of another length than most, or hold null or non-finite numbers.
    """
    ship_package()
    whole = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    valid = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
             .where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)))
    lengths = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not lengths:
        return valid.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score")
    valid = valid.where(F.size("embedding") == lengths["n"])
    shards = -(-lengths["count"] // SHARD)
    # Of equal vectors, one is searched for all; no query needs more than k of them beside itself.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (valid.withColumn("copy", copy).where(F.col("copy") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                .select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"), F.lit(0).alias("query"), "ids", "embedding"))
    queries = valid.where(is_query).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                                           F.lit(1).alias("query"), F.array("vec_id").alias("ids"), "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard, members, ids = None, None, [], []
        for batch in batches:
            place = batch["shard"].to_numpy() * 2 + batch["query"].to_numpy()
            values = batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)
            borders = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
            for a, b in zip(borders, borders[1:]):
                own = batch["ids"].slice(a, b - a).to_pylist()
                if place[a] // 2 != number:
                    number, shard, members, ids = place[a] // 2, None, [], []
                if place[a] % 2 == 0:
                    members.append(values[a:b])
                    ids += own
                elif members:
                    shard = shard or Shard(np.concatenate(members), ids)
                    rows = list(shard.search([i for i, in own], values[a:b], k))
                    yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), map(list, zip(*rows)))) if rows
                                                     else {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                                                           "score": pa.array([], pa.float64())})

    found = (distinct.union(queries).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "query", F.hash("embedding"))
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")
