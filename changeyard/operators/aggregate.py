"""Grouped sums, including sums over a changelog where a withdrawn row subtracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.schemas import DELETE, INSERT


def sum_by(table: DataFrame, keys: Sequence[str], value: str, out_type: str | None = None,
           alias: str | None = None) -> DataFrame:
    """Sum of ``value`` per group; NULL keys form a group, all-NULL values sum to NULL."""
    total = F.sum(value)
    if out_type:
        total = total.cast(out_type)
    return table.groupBy(*keys).agg(total.alias(alias or value))


def sum_having(table: DataFrame, keys: Sequence[str], value: str, equals) -> DataFrame:
    """Groups whose sum equals ``equals`` (NULL sums are left out)."""
    return sum_by(table, keys, value).where(F.col(value) == F.lit(equals))


def signed_sum(changes: DataFrame, keys: Sequence[str], value: str, out_type: str,
               change: str = "change") -> DataFrame:
    """Current totals from a changelog: I rows add, D rows subtract, emptied groups vanish.

    Beside the signed sum it keeps the signed row count and the signed count
    of non-NULL values, so an empty group is told apart from a total of zero
    and an all-NULL group keeps a NULL total.
    """
    sign = F.when(F.col(change) == INSERT, 1).when(F.col(change) == DELETE, -1).otherwise(0)
    v = F.col(value).cast(out_type)
    agg = changes.groupBy(*keys).agg(
        F.sum(sign).alias("_rows"),
        F.sum(F.when(F.col(value).isNotNull(), sign).otherwise(0)).alias("_vals"),
        F.sum(F.when(sign == 1, v).when(sign == -1, -v)).cast(out_type).alias("_sum"))
    return agg.where(F.col("_rows") > 0).select(
        *keys, F.when(F.col("_vals") > 0, F.col("_sum")).cast(out_type).alias(value))
