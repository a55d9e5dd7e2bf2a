"""Mixing document sources to target weights.

Each source gets a target number of words. A document is repeated
``target / size of its source`` times: the whole part of that rate for sure,
and once more with a probability equal to the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.llm.shared import stored, word_count
from changeyard.sources.tables import read_table


def repeating_weights(weights: list[float]) -> Column:
    """Weight of a source by its ``position``: ``weights`` dealt out in turn, again and again."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("position") % len(weights) + 1)


def source_targets(docs: DataFrame, weight: Column, share: float = 1.5, ceiling: float = 2.0) -> DataFrame:
    """Words to take from each source: one row per source with ``source_size`` and ``target``.

    ``weight`` is an expression over ``source`` and ``position`` (0, 1, ... in
    code point order, null last). All targets together are ``share`` times the
    corpus. A target stops at ``ceiling`` times its source's size; what it
    leaves goes to the other sources by weight, until none is above.
    """
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Filled up evenly, sources reach their ceiling in order of size per weight. With the first of them
    # full, the words left for each unit of weight are highest where exactly the right ones are full.
    filling = Window.orderBy(F.try_divide("source_size", "weight").asc_nulls_last(), "position")
    full = F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    left = F.sum("source_size").over(everywhere) * share - F.coalesce(full, F.lit(0)) * ceiling
    return (docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
            .withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", weight)
            .withColumn("level", F.try_divide(left, open_weight))
            .withColumn("level", F.coalesce(F.max("level").over(everywhere), F.lit(0.0)))
            .select("source", "source_size",
                    F.least(F.col("source_size") * ceiling, F.col("level") * F.col("weight")).alias("target")))


def with_copies(docs: DataFrame, weight: Column, share: float = 1.5, ceiling: float = 2.0,
                seed: int = 42) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes the document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; columns that carry one
    of the new names are replaced. The draw depends on the seed, the id and
    the text alone, so that reruns agree; rows repeated whole share a draw.
    Null texts have size 0, and null is a source like any other.
    """
    new = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*new)
    targets = stored(source_targets(docs, weight, share, ceiling), "source_targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")
    return (docs.alias("doc").join(targets.alias("goal"), F.expr("doc.source <=> goal.source"))
            .select(*(F.col(f"doc.`{c}`") for c in docs.columns), word_count(F.col("text")).alias("size"), "source_size", "target",
                    copies.alias("copies")))


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.5, ceiling: float = 2.0,
                seed: int = 42) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    Takes and draws as :func:`with_copies` says. An empty table gives an empty mix.
    """
    taken = with_copies(docs, weight, share, ceiling, seed).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a 3:1:2 mix of one and a half corpora takes from every document."""
    mixed = with_copies(read_table(spark, folder, "documents"), repeating_weights([3, 1, 2]))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
