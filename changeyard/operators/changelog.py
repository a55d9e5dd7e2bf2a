"""Changelogs: the difference of two states as withdrawn and added rows, and its replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.schemas import DELETE, INSERT


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times (a positive integer); the column is dropped."""
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))))
            .drop("_copy", count_col))


def diff(before: DataFrame, after: DataFrame, change: str = "change") -> DataFrame:
    """Multiset difference of two tables of the same columns as ``D``/``I`` rows.

    A row occurring ``b`` times before and ``a`` times after gives
    ``max(b-a, 0)`` copies tagged ``D`` and ``max(a-b, 0)`` tagged ``I``; NULLs
    compare equal. One shuffle on all columns, with map-side partial counts.
    """
    cols = before.columns
    signed = (before.select(*cols, F.lit(-1).alias("_sign"))
              .unionByName(after.select(*cols, F.lit(1).alias("_sign"))))
    net = signed.groupBy(*cols).agg(F.sum("_sign").alias("_net")).where(F.col("_net") != 0)
    tagged = net.select(*cols, F.abs("_net").alias("_n"),
                        F.when(F.col("_net") > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias(change))
    return repeated(tagged, "_n")


def replay(changes: DataFrame, columns: Sequence[str] | None = None, change: str = "change") -> DataFrame:
    """The state a changelog describes: each row as often as its net count (+1 I, -1 D).

    Rows with a net count of zero or below are left out; ``net_counts``
    shows them.
    """
    net = net_counts(changes, columns, change).where(F.col("net") > 0)
    return repeated(net, "net")


def net_counts(changes: DataFrame, columns: Sequence[str] | None = None, change: str = "change") -> DataFrame:
    """Net count (+1 per I, -1 per D) of every distinct row of a changelog."""
    cols = list(columns) if columns is not None else [c for c in changes.columns if c not in (change, "batch_id")]
    sign = F.when(F.col(change) == INSERT, 1).when(F.col(change) == DELETE, -1).otherwise(0)
    return changes.groupBy(*cols).agg(F.sum(sign).cast("long").alias("net"))


def keyed_diff(before: DataFrame, after: DataFrame, key: Sequence[str], change: str = "change") -> DataFrame:
    """Changelog between two tables with one row per key.

    For each key whose row differs (NULL-safe) or exists on one side only:
    the before row tagged ``D`` if it had one, the after row tagged ``I`` if
    it has one. NULL key values are a key of their own.
    """
    key = list(key)
    vals = [c for c in before.columns if c not in key]
    b = before.select(*[F.col(c).alias("_b_" + c) for c in before.columns], F.lit(True).alias("_in_b"))
    a = after.select(*[F.col(c).alias("_a_" + c) for c in before.columns], F.lit(True).alias("_in_a"))
    cond = None
    for k in key:
        c = F.col("_b_" + k).eqNullSafe(F.col("_a_" + k))
        cond = c if cond is None else cond & c
    j = b.join(a, cond, "full_outer")
    same = F.col("_in_b").isNotNull() & F.col("_in_a").isNotNull()
    for v in vals:
        same = same & F.col("_b_" + v).eqNullSafe(F.col("_a_" + v))
    changed = j.where(~same)
    dels = changed.where(F.col("_in_b").isNotNull()).select(
        *[F.col("_b_" + c).alias(c) for c in before.columns], F.lit(DELETE).alias(change))
    ins = changed.where(F.col("_in_a").isNotNull()).select(
        *[F.col("_a_" + c).alias(c) for c in before.columns], F.lit(INSERT).alias(change))
    return dels.unionByName(ins)
