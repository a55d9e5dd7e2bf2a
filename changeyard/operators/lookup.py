"""History lookups and backfill: which keys lack a partner, and fetching their history.

A live change whose partner did not change has its partner's current version
only in history. These operators find such keys and fetch every stored
version of them with set-based joins, never one lookup per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keys_of(*frames: DataFrame, on: Sequence[str] = ("reg_id",)) -> DataFrame:
    """Key values that occur in any of ``frames``, as often as they occur.

    They serve as the right side of semi and anti joins, which need no
    distinct keys. Adaptive execution can split a hot key of such a join only
    if no aggregate stands between the shuffle and the join.
    """
    cols = list(on)
    out = None
    for f in frames:
        k = f.select(*cols)
        out = k if out is None else out.unionByName(k)
    return out


def orphans(live: DataFrame, partner: DataFrame, on: Sequence[str] = ("reg_id",)) -> DataFrame:
    """Distinct rows of ``live`` whose key occurs in no row of ``partner`` (NOT EXISTS)."""
    return live.distinct().join(partner.select(*on), list(on), "left_anti").select(*live.columns)


def fetch_history(history: DataFrame, probe: DataFrame, on: Sequence[str] = ("reg_id",)) -> DataFrame:
    """Every stored row of ``history`` whose key equals a probe key; no probe column.

    A key probed many times is fetched once, a row stored twice comes back
    twice, and NULL keys never match (a left semi join).
    """
    return history.join(probe.select(*on), list(on), "left_semi").select(*history.columns)


def backfill(live: DataFrame, history: DataFrame, probe: DataFrame,
             on: Sequence[str] = ("reg_id",), dedupe: bool = True) -> DataFrame:
    """Live records united with the history of the probe keys; identical records once.

    With ``dedupe=False`` copies stay. A consumer that de-duplicates later
    anyway (the latest-version rule does, after its per-key limit) saves a
    shuffle of the whole log on all columns that way.
    """
    cols = live.columns
    log = live.unionByName(fetch_history(history, probe, on).select(*cols))
    return log.distinct() if dedupe else log
