"""Latest version of each key in a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.schemas import LIVE_OP


def latest_versions(log: DataFrame, keys: Sequence[str], seq: str = "seq", op: str = "op",
                    live_op: str = LIVE_OP) -> DataFrame:
    """Records at the highest sequence of their key whose flag is exactly ``live_op``.

    The highest sequence is taken over all records of a key, whatever their
    flag, so a key whose newest record is a delete (or any flag other than
    ``live_op``) disappears and an older live version is never revived. All
    records tied at the top survive; identical records count once. Records
    with a NULL key column or a NULL sequence are dropped first.

    Planned as ``rank() == 1`` over the key: Spark runs a partial per-key
    group limit before the shuffle, so a hot key sends only the rows tied at
    each input partition's local top through the exchange. The final
    ``distinct`` reuses the key partitioning and needs no second shuffle.
    """
    cond = F.col(seq).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(seq).desc())
    top = log.where(cond).withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return top.where(F.col(op) == live_op).distinct()
