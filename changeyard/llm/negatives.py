"""Hard negatives: for each anchor and one of its positives, rows of other labels that score nearly as high.

Vectors are made whole numbers, so that all scores are exact. Anchors and
candidates are cut into blocks, and each pair of blocks is multiplied in a task
of its own, by Strassen's method. A block pair only passes on the few best rows
of each anchor; these short lists merge into the final ones. The first pass
finds the positives, the second one the negatives, whose scores have to lie in a
window below a positive's.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeyard.llm.shared import stored

#: Anchors and candidates of one block.
ANCHORS, CANDIDATES = 1024, 8192
#: Matrices with a side this short are multiplied directly.
LEAF = 64
#: What a component is multiplied with before it is rounded down.
SCALE = 256


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's recursion: seven products of quarters instead of eight.

    Sides of odd length are padded with a row or column of zeros.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    (m, k), n = (s // 2 for s in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    product = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return product[:rows, :columns]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``rows`` with a ``block`` by the hash of the id, and the number of blocks of about ``size`` rows."""
    count = max(1, -(-rows.count() // size))
    return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count))), count


def _all_blocks(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, lowest_percent: int = 80) -> DataFrame:
    """Negatives for every anchor and each of its positives, hardest first.

    ``vectors`` has a unique ``vec_id``, ``embedding`` and ``label``;
    ``is_anchor`` is a condition on ``vec_id``. A score is the inner product of
    two vectors after each component ``x`` became ``floor(256 * x)``. Positives
    are the ``positives`` best rows of the anchor's label beside itself.
    Negatives are the ``negatives`` best rows of other labels that score at most
    as high as the positive and at least ``lowest_percent`` percent of it. Ties
    go to the smaller id. Columns: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id or label take no part, nor do vectors that are null,
    empty, of another length than most, or hold null or non-finite numbers.
    Components must be so small that 100 times any score fits 64 bits; vectors
    with larger ones take no part either. Of several rows with one id, the one
    with the smallest label, then the smallest vector, counts.
    """
    numbers = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE))
    whole = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    valid = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
             .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole & (F.size("embedding") > 0)))
    length = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not length:
        return vectors.sparkSession.createDataFrame([], result)
    # Strassen's sums of quarters may wrap round on the way: whole numbers of 64 bits still end up right.
    largest = int((2**63 / 100 / length["n"]) ** 0.5)
    valid = stored(valid.where(F.size("embedding") == length["n"]).withColumn("numbers", numbers).drop("embedding")
                   .where(F.forall("numbers", lambda x: x.between(-largest, largest)))
                   .groupBy("vec_id").agg(F.min(F.struct("label", "numbers")).alias("row")).select("vec_id", "row.*"),
                   "whole_number_vectors")
    candidates, candidate_blocks = _blocks(valid, CANDIDATES)
    anchors, anchor_blocks = _blocks(valid.where(is_anchor), ANCHORS)
    candidates = candidates.select("*", _all_blocks(anchor_blocks).alias("anchor_block"))

    def in_blocks(anchors: DataFrame, find: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
        """``find`` for each pair of blocks, with the scores of all anchors and candidates there."""
        def multiplied(left: pa.Table, right: pa.Table) -> pa.Table:
            scores = np.zeros((left.num_rows, right.num_rows), np.int64)
            if left.num_rows and right.num_rows:
                scores = multiply(_matrix(left["numbers"], left.num_rows), _matrix(right["numbers"], right.num_rows).T)
            return find(left, right, scores)

        sent = anchors.select("*", _all_blocks(candidate_blocks).alias("candidate_block"))
        # Anchors are candidates too: columns of their own keep the two sides apart.
        return (sent.toDF(*sent.columns).groupBy("block", "candidate_block")
                .cogroup(candidates.groupBy("anchor_block", "block")).applyInArrow(multiplied, schema))

    def find_positives(left: pa.Table, right: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, labels, rows = right["vec_id"].to_numpy(), right["label"].to_numpy(), []
        for anchor, label, row in zip(left["vec_id"].to_pylist(), left["label"].to_pylist(), scores):
            own = np.flatnonzero((labels == label) & (ids != anchor))
            own = own[best(row[own], ids[own], positives)]
            rows.append((np.full(len(own), anchor), ids[own], row[own]))
        return _table(rows, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(left: pa.Table, right: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, labels, rows = right["vec_id"].to_numpy(), right["label"].to_numpy(), []
        for anchor, label, found, row in zip(*(left[c].to_pylist() for c in ("vec_id", "label", "positives")), scores):
            others = np.flatnonzero(labels != label)
            for positive in found:
                score = positive["positive_score"]
                near = others[(100 * row[others] >= lowest_percent * score) & (row[others] <= score)]
                near = near[best(row[near], ids[near], negatives)]
                n = len(near)
                rows.append((np.full(n, anchor), np.full(n, positive["positive_id"]), np.full(n, positive["place"]),
                             ids[near], np.full(n, score), row[near]))
        return _table(rows, ["anchor_id", "positive_id", "place", "negative_id", "positive_score", "negative_score"])

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = (in_blocks(anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
              .withColumn("place", place).where(F.col("place") <= positives)
              .groupBy("anchor_id").agg(F.collect_list(F.struct("place", "positive_id", "positive_score")).alias("positives")))
    chosen = stored(chosen, "positives")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (in_blocks(anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), find_negatives,
                      "anchor_id long, positive_id long, place long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _table(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    """Columns of whole numbers out of pieces of them."""
    nothing = np.zeros(0, np.int64)
    return pa.table({name: np.concatenate([nothing, *column]).astype(np.int64)
                     for name, column in zip(names, list(zip(*rows)) or [()] * len(names))})
