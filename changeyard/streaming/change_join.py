"""The change join of any two change streams, published as an insert/delete changelog.

It is the streaming form of ``plans.generic.change_join``: every join value
that arrives live on either side fetches its history from both sides once,
each side keeps the latest versions of a join value, and the pairs they form
are emitted as they come and go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from changeyard.schemas import DELETE, INSERT, LIVE_OP
from changeyard.streaming.runner import run_available, use_rocksdb_state
from changeyard.streaming.sinks import BatchLog


@dataclass
class StreamSide:
    """One input of a streaming change join.

    ``live`` is a stream of change records, ``history`` a stored table with
    the same columns, or None. ``on`` names the join columns; the two sides
    pair them by position, so their names may differ. Columns hold single
    values, not arrays or maps.
    """

    live: DataFrame
    history: DataFrame | None
    on: Sequence[str]
    seq: str = "seq"
    op: str = "op"


class VersionPairs(StatefulProcessor):
    """Latest versions of a join value on both sides, and the pairs they form.

    Input rows, grouped by the join columns: ``side`` (0 or 1), ``seq``,
    ``live`` and the values of both sides, of which one side's are null. A
    side's state is its highest sequence and an entry for each distinct record
    there. Emits the values of both sides and ``change``.
    """

    def __init__(self, columns: tuple[list[str], list[str]], schemas: tuple[T.StructType, T.StructType]):
        self.columns, self.schemas = columns, schemas

    def init(self, handle: StatefulProcessorHandle) -> None:
        seen = T.StructType([T.StructField("live", T.BooleanType())])
        self.top = [handle.getValueState(f"top_{side}", "seq long") for side in (0, 1)]
        self.records = [handle.getMapState(f"records_{side}", self.schemas[side], seen) for side in (0, 1)]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        tops = [state.get() for state in self.top]
        tops = [None if top is None else top[0] for top in tops]
        before = [{tuple(record): live for record, (live,) in state.iterator()} for state in self.records]
        after = [dict(records) for records in before]
        for row in rows:
            side, seq = row["side"], row["seq"]
            if tops[side] is None or seq > tops[side]:
                tops[side], after[side] = seq, {}
            if seq == tops[side]:
                after[side][tuple(row[c] for c in self.columns[side])] = row["live"]
        for side, (old, new) in enumerate(zip(before, after)):
            if old != new:
                self.top[side].update((tops[side],))
                for record in old.keys() - new.keys():
                    self.records[side].removeKey(record)
                for record in new.keys() - old.keys():
                    self.records[side].updateValue(record, (new[record],))
        old, new = (Counter(a + b for a, live in left.items() if live for b, other in right.items() if other)
                    for left, right in (before, after))
        names = [*self.columns[0], *self.columns[1], "change"]
        for pairs, change in ((old - new, DELETE), (new - old, INSERT)):
            for pair in pairs.elements():
                yield Row(**dict(zip(names, (*pair, change))))

    def close(self) -> None:
        pass


def change_join_stream(left: StreamSide, right: StreamSide, select: Sequence[tuple[str, int, str]]) -> DataFrame:
    """Streaming changelog (``change`` I/D) of the latest live versions of two sides, joined.

    ``select`` lists the output columns as (name, side, column), with side 0
    for ``left`` and 1 for ``right``. Records with a null join column or
    sequence take no part, and identical records count once.
    """
    sides = (left, right)
    if len(left.on) != len(right.on):
        raise ValueError("both sides need equally many join columns")
    keys = [f"key_{i}" for i in range(len(left.on))]
    columns = tuple([f"value_{n}_{i}" for i in range(len(side.live.columns))] for n, side in enumerate(sides))
    schemas = tuple(T.StructType([T.StructField(c, f.dataType) for c, f in zip(columns[n], side.live.schema.fields)])
                    for n, side in enumerate(sides))

    def tagged(df: DataFrame, n: int) -> DataFrame:
        """Records of side ``n`` in the common columns of both."""
        side = sides[n]
        kept = df.where(" and ".join(f"`{c}` is not null" for c in (*side.on, side.seq)))
        values = [F.col(f"`{c}`").alias(v) for c, v in zip(side.live.columns, columns[n])]
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas[1 - n].fields]
        return kept.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(side.on, keys)], F.lit(n).alias("side"),
                           F.col(f"`{side.seq}`").cast("long").alias("seq"),
                           F.coalesce(F.col(f"`{side.op}`") == LIVE_OP, F.lit(False)).alias("live"),
                           *(values + others if n == 0 else others + values))

    def newest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves out records that a newer one of the same batch replaces, which spares the shuffle of a hot key."""
        for batch in batches:
            found = batch.select([*keys, "side", "seq"]).to_pandas()
            top = found.groupby([*keys, "side"], sort=False)["seq"].transform("max")
            yield batch.filter(pa.array((found["seq"] == top).to_numpy(bool)))

    live = tagged(left.live, 0).unionByName(tagged(right.live, 1))
    stored = [tagged(side.history.select(*side.live.columns), n) for n, side in enumerate(sides) if side.history is not None]
    records = live
    for history in stored[:1] if len(stored) < 2 else [stored[0].unionByName(stored[1])]:
        first_seen = live.select(*keys).dropDuplicates(keys)
        records = live.unionByName(first_seen.join(history, keys).select(*live.columns))
    output = T.StructType([*schemas[0].fields, *schemas[1].fields, T.StructField("change", T.StringType())])
    changes = (records.mapInArrow(newest, records.schema).groupBy(*keys)
               .transformWithState(VersionPairs(columns, schemas), output, "Append", "None"))
    place = [dict(zip(side.live.columns, columns[n])) for n, side in enumerate(sides)]
    return changes.select(*[F.col(place[n][c]).alias(name) for name, n, c in select], "change")


def run_change_join(left: StreamSide, right: StreamSide, select: Sequence[tuple[str, int, str]], run: str) -> BatchLog:
    """Run the join over all that has arrived, into the changelog table ``{run}/changes``; returns that table.

    A later call with the same ``run`` folder goes on where this one stopped.
    """
    use_rocksdb_state(left.live.sparkSession)
    changes = change_join_stream(left, right, select)
    log = BatchLog(f"{run}/changes", changes.schema)
    run_available(changes.writeStream.foreachBatch(log.writer()).option("checkpointLocation", f"{run}/checkpoints/join"))
    return log
