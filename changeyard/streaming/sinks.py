"""Micro-batch sinks that survive retries and restarts.

``foreachBatch`` delivers a micro-batch at least once: after a failure the
same batch id comes again. Each sink here writes a batch under its batch id
and skips a batch id it already committed, so a replayed batch is stored
once. A batch log moves a finished batch into place by one rename; a stored
table commits a version by a marker written after its data. So a batch that
failed half-way is rewritten in full on its next delivery.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from changeyard.operators import changelog


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give ``source`` the name ``target`` in one step; the folder above must exist or be creatable."""
    fs, p = _fs(spark, source)
    new = _fs(spark, target)[1]
    fs.mkdirs(new.getParent())
    if not fs.rename(p, new):
        raise OSError(f"{source} could not be moved to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """A small text file that is either there as a whole or not at all."""
    aside = f"{path}.{uuid.uuid4().hex}.unfinished"
    fs, p = _fs(spark, aside)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()
    move(spark, aside, path)


def read_note(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class BatchLog:
    """An append-only table of micro-batches, one folder per batch id.

    ``write`` stores a batch aside and then moves it into place, so that
    readers of the folder, streams included, only ever see whole batches. A
    batch id that is there already is skipped. ``read`` returns every batch.

    ``compact`` folds the batches so far into a snapshot: each distinct row
    and its net count. ``net_counts`` then reads the last snapshot and the batches
    after it only. The folded batches stay where they are, for streams that
    still read them.
    """

    def __init__(self, path: str, schema: StructType, parts: Sequence[str] = ()):
        """``parts`` names columns whose values get folders of their own, so that readers can skip the others."""
        self.path = path.rstrip("/")
        self.schema, self.parts = schema, list(parts)

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, batch: DataFrame, batch_id: int) -> bool:
        """Store one micro-batch unless it was stored before; returns whether it wrote."""
        spark = batch.sparkSession
        if path_exists(spark, self._batch_path(batch_id)):
            return False
        aside = f"{self.path}/_unfinished/{uuid.uuid4().hex}"
        batch.select(*self.schema.names).write.partitionBy(*self.parts).parquet(aside)
        move(spark, aside, self._batch_path(batch_id))
        return True

    def batches(self, spark: SparkSession) -> list[int]:
        """Ids of the stored batches, in order."""
        names = list_names(spark, self.path)
        return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))

    def read(self, spark: SparkSession, after: int | None = None) -> DataFrame:
        """All batches, or those ``after`` a batch id, with their ``batch_id``."""
        full = StructType(list(self.schema.fields) + [StructField("batch_id", LongType())])
        found = [b for b in self.batches(spark) if after is None or b > after]
        if not found:
            return spark.createDataFrame([], full)
        paths = [self.path] if after is None else [self._batch_path(b) for b in found]
        return spark.read.schema(full).option("basePath", self.path).parquet(*paths)

    def writer(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function storing each micro-batch in this log."""
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.write(batch, batch_id)
        return write_batch

    def snapshots(self, spark: SparkSession) -> list[int]:
        """Last batch id of every snapshot, in order."""
        names = list_names(spark, f"{self.path}/_snapshots")
        return sorted(int(n.removeprefix("upto=")) for n in names if n.startswith("upto="))

    def net_counts(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Each distinct row (but ``change``) with ``net``, its added less its withdrawn copies, where that is not 0.

        Reads the last snapshot and the batches after it, as far as batch ``upto``.
        """
        columns = [c for c in self.schema.names if c != "change"]
        usable = [s for s in self.snapshots(spark) if upto is None or s <= upto]
        later = self.read(spark, after=usable[-1] if usable else None)
        if upto is not None:
            later = later.where(F.col("batch_id") <= upto)
        net = changelog.net_counts(later, columns)
        if usable:
            kind = StructType([f for f in self.schema.fields if f.name != "change"] + [StructField("net", LongType())])
            snapshot = spark.read.schema(kind).parquet(f"{self.path}/_snapshots/upto={usable[-1]}")
            net = snapshot.unionByName(net).groupBy(*columns).agg(F.sum("net").alias("net"))
        return net.where(F.col("net") != 0)

    def compact(self, spark: SparkSession) -> int | None:
        """Store a snapshot that covers all batches so far, and return the id of the last of them.

        Builds on the snapshot before. It counts once it is whole: a compaction
        that fails halfway leaves the log as it was, and one that has nothing
        new to cover does nothing.
        """
        found = self.batches(spark)
        if not found or found[-1] in self.snapshots(spark):
            return found[-1] if found else None
        aside = f"{self.path}/_unfinished/{uuid.uuid4().hex}"
        self.net_counts(spark, upto=found[-1]).write.parquet(aside)
        move(spark, aside, f"{self.path}/_snapshots/upto={found[-1]}")
        return found[-1]


class PartedTable:
    """A stored table in parts by a hash of its key; a micro-batch rewrites only the parts it touches.

    ``merge_changelog`` applies withdrawn and added rows as a multiset;
    ``upsert`` replaces the rows of the keys a batch touches. A batch writes its
    parts to a new folder and then commits a note that names the current folder
    of every part. The switch to the new version is one rename, and a batch id
    that has a note is skipped. ``parts`` holds for a new table; an existing one
    keeps its number.

    The folders of replaced parts go once the next version is committed too, so
    that whoever reads the version before can finish. Only folders that this
    object wrote are deleted; those of earlier runs stay.
    """

    def __init__(self, path: str, schema: StructType, key: Sequence[str], parts: int = 64):
        self.path = path.rstrip("/")
        self.schema, self.key, self.parts = schema, list(key), parts
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def versions(self, spark: SparkSession) -> list[int]:
        return sorted(int(n) for n in list_names(spark, f"{self.path}/_commits") if n.isdigit())

    def current(self, spark: SparkSession) -> dict[int, str]:
        """Folder of every part that has rows, in the last committed version."""
        versions = self.versions(spark)
        if not versions:
            return {}
        note = json.loads(read_note(spark, f"{self.path}/_commits/{versions[-1]}"))
        self.parts = note["parts"]
        return {int(part): folder for part, folder in note["folders"].items()}

    def _load(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(f"{self.path}/{folder}" for folder in sorted(folders)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current (last committed) version of the table."""
        return self._load(spark, list(self.current(spark).values()))

    def _change(self, touched: DataFrame, batch_id: int, new_rows: Callable[[DataFrame], DataFrame]) -> bool:
        """Replace the parts that hold keys of ``touched`` by ``new_rows`` of what they hold now."""
        spark = touched.sparkSession
        if batch_id in self.versions(spark):
            return False
        folders = self.current(spark)
        part = F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")
        parts = {r[0] for r in touched.select(part.alias("part")).distinct().collect()}
        batch = f"batch={batch_id}-{uuid.uuid4().hex[:12]}"
        if parts:
            rows = new_rows(self._load(spark, [f for p, f in folders.items() if p in parts]))
            (rows.select(*self.schema.names, part.alias("part")).repartition("part")
             .write.partitionBy("part").parquet(f"{self.path}/{batch}"))
        written = {int(n.removeprefix("part=")): f"{batch}/{n}" for n in list_names(spark, f"{self.path}/{batch}") if n.startswith("part=")}
        kept = {p: f for p, f in folders.items() if p not in parts}
        note = {"parts": self.parts, "folders": {**kept, **written}}
        write_note(spark, f"{self.path}/_commits/{batch_id}", json.dumps(note))
        self._forget({f for p, f in folders.items() if p in parts}, spark)
        self._written |= set(written.values())
        return True

    def _forget(self, replaced: set[str], spark: SparkSession) -> None:
        for folder in self._replaced:
            fs, p = _fs(spark, f"{self.path}/{folder}")
            fs.delete(p, True)
        self._written -= self._replaced
        self._replaced = replaced & self._written

    def merge_changelog(self, changes: DataFrame, batch_id: int, change: str = "change") -> bool:
        """Apply a batch of I/D rows: a D removes one identical row, an I adds one."""
        columns = self.schema.names

        def merged(current: DataFrame) -> DataFrame:
            rows = current.select(*columns, F.lit("I").alias(change)).unionByName(changes.select(*columns, change))
            return changelog.replay(rows, columns, change)

        return self._change(changes, batch_id, merged)

    def upsert(self, rows: DataFrame, deleted_keys: DataFrame, batch_id: int) -> bool:
        """Replace the rows of every key in ``rows`` or ``deleted_keys``; NULL keys match NULL."""
        touched = rows.select(*self.key).unionByName(deleted_keys.select(*self.key)).distinct()

        def replaced(current: DataFrame) -> DataFrame:
            same = F.lit(True)
            for k in self.key:
                same = same & current[k].eqNullSafe(touched[k])
            return current.join(touched, same, "left_anti").unionByName(rows.select(*self.schema.names))

        return self._change(touched, batch_id, replaced)
