"""Running streaming queries: state store settings and bounded runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeyard.workspace import ship_package

#: State entries that the keys of a stateful stream share. A checkpoint keeps the number it began with.
STATE_ENTRIES = 256

#: Size of the rows that a task looks at together before it sends them to their state entries.
GATHERED_BYTES = 32 * 1024 * 1024

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to disk and is required by transformWithState."""
    ship_package(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def state_entry(key: str, entries: int | None = STATE_ENTRIES) -> Column:
    """The state entry that holds ``key``, as a column ``entry`` to group by.

    A Python processor pays for each group it is called for far more than for
    a record, so many keys share an entry, which is read and written as a whole.
    With ``entries`` None each key has its own, which suits streams that
    change few keys at a time.
    """
    column = F.col(key) if entries is None else F.pmod(F.xxhash64(key), F.lit(entries))
    return column.cast("string").alias("entry")


def as_record(*columns: str | Column) -> Column:
    """The values of some columns as texts, in one JSON list ``record``."""
    return F.to_json(F.array(*(F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns))).alias("record")


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """``batches`` put together to tables of about ``GATHERED_BYTES``, so that more rows of a key meet."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= GATHERED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def join_records(entry: pa.Array, record: pa.Array) -> pa.RecordBatch:
    """One row for each distinct ``entry``, with every ``record`` of it in one JSON list ``records``."""
    numbered = entry.dictionary_encode()
    number = numbered.indices.to_numpy()
    ends = np.cumsum(np.bincount(number, minlength=len(numbered.dictionary)))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), record.take(pa.array(np.argsort(number, kind="stable"))))
    records = pc.binary_join_element_wise("[", pc.binary_join(lists, ","), "]", "")
    return pa.RecordBatch.from_arrays([numbered.dictionary, records], names=["entry", "records"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in gathered(batches):
        if rows.num_rows:
            yield join_records(rows["entry"].chunk(0), rows["record"].chunk(0))


def by_entry(rows: DataFrame) -> DataFrame:
    """Rows of ``entry`` and ``record``, joined within large batches of rows, so that a processor gets few of them."""
    return rows.mapInArrow(_joined, "entry string, records string")


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start a query that processes everything available now, in micro-batches, and then stops.

    The query's failure, if any, is raised here. With ``timeout_s``, a query
    that does not end in that time is stopped and reported.
    """
    q = writer.trigger(availableNow=True).start()
    try:
        finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination() or True
    except Exception:
        q.stop()
        raise
    if not finished:
        q.stop()
        raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_s} s")
    return q
