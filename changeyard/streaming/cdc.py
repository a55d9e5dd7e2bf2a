"""Streaming jobs of the change warehouse.

The topics are read as streams of messages (from Kafka, or here from landed
message tables read as file streams); the archives are static history.

The detail stream tags both decoded topics into one stream, reduces every
input partition to the rows at its own top sequence per registration and side,
and groups registrations into one stateful processor that emits the detail's
insert/delete changelog. The archives are read once: their latest versions are
the processor's initial state. The totals layer reads that changelog as a
stream of its own and keeps retracting sums per taxpayer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard import schemas as S
from changeyard.functions import decode
from changeyard.operators import changelog
from changeyard.plans.warehouse import (LEVY_ARCHIVE_TABLE, LEVY_TOPIC_TABLE, PAYER_ARCHIVE_TABLE,
                                        PAYER_TOPIC_TABLE, rejected_messages)
from changeyard.sources.messages import landed_message_stream
from changeyard.sources.tables import read_table
from changeyard.streaming import processors as P
from changeyard.streaming.runner import (STATE_ENTRIES, as_record, by_entry, gathered, join_records, run_available,
                                         state_entry, use_rocksdb_state)
from changeyard.streaming.sinks import BatchLog, PartedTable
from changeyard.workspace import run_folder

# One schema for records of both sides, told apart by ``side``; ``record`` is a JSON list of side, registration and that side's fields.
TAGGED = T.StructType([
    T.StructField("entry", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("reg_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_ms", T.LongType()),
    T.StructField("record", T.StringType()),
])
PACKED = T.StructType([T.StructField("entry", T.StringType()), T.StructField("records", T.StringType())])

DETAIL_CHANGE = T.StructType(list(S.DETAIL.fields) + [T.StructField("change", T.StringType())])
LEVY_CHANGE = T.StructType(list(S.LEVY.fields) + [T.StructField("change", T.StringType())])
TOTAL_CHANGE = T.StructType(list(S.PAYER_TOTAL.fields) + [T.StructField("change", T.StringType())])

#: How long a registration may be idle before it is forgotten, and how far the stream's time trails its newest message.
DETAIL_IDLE_MS, DETAIL_DELAY = 12 * 3600 * 1000, "2 hours"

#: Stands for the arrival of rows that have none.
NEVER = np.iinfo(np.int64).min

#: Consecutive offsets of a topic partition that share one state entry.
OFFSET_RUN = 65_536

#: State entries that the pending levies of one registration are dealt out to.
LEVY_SHARES = 8


def _tagged(df: DataFrame, side: str, fields: Sequence[str], entries: int | None) -> DataFrame:
    arrival = F.unix_millis("broker_ts") if "broker_ts" in df.columns else F.lit(None).cast("long")
    return df.where(F.col("reg_id").isNotNull() & F.col("seq").isNotNull()).select(
        state_entry("reg_id", entries), F.lit(side).alias("side"), "reg_id", "seq", arrival.alias("arrived_ms"),
        as_record(F.lit(side), "reg_id", *fields))


def tag_levy(levy: DataFrame, entries: int | None = STATE_ENTRIES) -> DataFrame:
    """Levy records that have a registration and a sequence, in the tagged two-sided schema."""
    return _tagged(levy, P.LEVY_SIDE, P.LEVY_RECORD, entries)


def tag_payer(payer: DataFrame, entries: int | None = STATE_ENTRIES) -> DataFrame:
    """Payer records that have a registration and a sequence, in the tagged two-sided schema."""
    return _tagged(payer, P.PAYER_SIDE, P.PAYER_RECORD, entries)


def _local_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each large batch of rows, only those at the top sequence of their side and registration, joined for each state entry.

    A row below that can never be a latest version, so dropping it early is
    exact; it bounds what a hot registration sends through the shuffle. The
    rows that stay carry the last arrival of all.
    """
    for rows in gathered(batches):
        if not rows.num_rows:
            continue
        registration = rows["reg_id"].chunk(0).dictionary_encode()
        group = registration.indices.to_numpy() * 2 + pc.equal(rows["side"], P.LEVY_SIDE).to_numpy()
        seq, arrived = rows["seq"].to_numpy(), rows["arrived_ms"].fill_null(NEVER).to_numpy()
        top, last = (np.full(2 * len(registration.dictionary), NEVER) for _ in range(2))
        np.maximum.at(top, group, seq)
        np.maximum.at(last, group, arrived)
        kept = np.flatnonzero(top[group] == seq)
        # Equal records that are left have the same sequence, so one of them will do.
        record = rows["record"].chunk(0).take(pa.array(kept)).dictionary_encode()
        kept = kept[np.unique(record.indices.to_numpy(), return_index=True)[1]]
        ms = last[group[kept]]
        texts = pc.binary_join_element_wise(
            "[", pa.array(ms, mask=ms == NEVER).cast(pa.string()).fill_null("null"), ",", pa.array(seq[kept]).cast(pa.string()), ",",
            record.dictionary, "]", "")
        yield join_records(rows["entry"].chunk(0).take(pa.array(kept)), texts)


def _keys_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each registration of a large batch of rows once."""
    for rows in gathered(batches):
        yield pa.RecordBatch.from_arrays([pc.unique(rows["reg_id"])], names=["reg_id"])


def touched_registrations(rows: DataFrame) -> DataFrame:
    """The registrations of ``rows``, which may be a stream, as ``reg_id``.

    Those that many input partitions have in common are brought together first,
    or else the history of each would be fetched for every one of these partitions.
    """
    kind = "reg_id string"
    return rows.select("reg_id").mapInArrow(_keys_once, kind).repartition("reg_id").mapInArrow(_keys_once, kind)


def latest_history(history: DataFrame) -> DataFrame:
    """One row for each state entry of tagged ``history``: for each registration the highest sequence of each side and the records there, as JSON."""
    place = F.rank().over(Window.partitionBy("reg_id", "side").orderBy(F.desc("seq")))
    columns = []
    for side, name in ((P.LEVY_SIDE, "levy"), (P.PAYER_SIDE, "payer")):
        own = F.col("side") == side
        fields = F.slice(F.from_json("record", "array<string>"), 3, 100)
        columns += [F.max(F.when(own, F.col("seq"))).alias(f"{name}_seq"), F.collect_set(F.when(own, fields)).alias(name)]
    latest = history.withColumn("place", place).where("place = 1").groupBy("entry", "reg_id").agg(*columns)
    versions = F.struct("reg_id", "levy_seq", "levy", "payer_seq", "payer")
    return latest.groupBy("entry").agg(F.to_json(F.collect_list(versions)).alias("versions"))


def detail_changes(levy_messages: DataFrame, payer_messages: DataFrame, levy_archive: DataFrame,
                   payer_archive: DataFrame, idle_ms: int | None = None, entries: int | None = None) -> DataFrame:
    """Streaming changelog (``change`` I/D) of the warehouse detail.

    ``levy_messages`` and ``payer_messages`` are message streams; the
    archives are static. The first micro-batch loads the latest versions of
    both archives into the state, and no later one reads them.

    With ``idle_ms`` a registration is forgotten once it has been idle that
    long in the stream's own time. It may come back in any micro-batch, so each
    one then looks the history of its registrations up in the archives, which
    should by then hold what arrived before the idle time. The changelog also
    has ``RESTART`` rows, for :func:`write_after_restarts`.

    Registrations share ``entries`` state entries, ``STATE_ENTRIES`` if not
    given. Those that can be forgotten have an entry each unless it is given.
    """
    if entries is None and idle_ms is None:
        entries = STATE_ENTRIES
    live = (tag_levy(decode.decode_levy_messages(levy_messages).where("reason is null"), entries)
            .unionByName(tag_payer(decode.decode_payer_messages(payer_messages).where("reason is null"), entries)))
    history = tag_levy(levy_archive, entries).unionByName(tag_payer(payer_archive, entries))
    if idle_ms is None:
        return live.mapInArrow(_local_top, PACKED).groupBy("entry").transformWithState(
            P.LatestVersionJoin(), DETAIL_CHANGE, "Append", "None", initialState=latest_history(history).groupBy("entry"))
    live = live.withColumn("arrived", F.timestamp_millis("arrived_ms")).withWatermark("arrived", DETAIL_DELAY).drop("arrived")
    fetched = touched_registrations(live).join(history, "reg_id").select(*TAGGED.names)
    return live.unionByName(fetched).mapInArrow(_local_top, PACKED).groupBy("entry").transformWithState(
        P.LatestVersionJoin(idle_ms=idle_ms), DETAIL_CHANGE, "Append", "EventTime")


def write_after_restarts(log: BatchLog) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for a changelog with forgotten registrations.

    What the log holds of a registration that starts afresh is withdrawn,
    unless the new rows repeat it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            restarted = batch.where(F.col("change") == P.RESTART).select("reg_id")
            published = log.net_counts(batch.sparkSession, upto=batch_id - 1).join(restarted, "reg_id", "left_semi")
            withdrawn = batch.where(F.col("change") == S.DELETE).select(*S.DETAIL_COLUMNS).unionByName(
                changelog.repeated(published, "net").select(*S.DETAIL_COLUMNS))
            log.write(changelog.diff(withdrawn, batch.where(F.col("change") == S.INSERT).select(*S.DETAIL_COLUMNS)), batch_id)
        finally:
            batch.unpersist()
    return write


def latest_levy_changes(levy_messages: DataFrame) -> DataFrame:
    """Streaming changelog of the latest live levy version per registration (no history)."""
    records = tag_levy(decode.levy_changes(levy_messages)).mapInArrow(_local_top, PACKED)
    return records.groupBy("entry").transformWithState(
        P.LatestVersionJoin(emit="levy"), LEVY_CHANGE, "Append", "None")


def orphan_levy_changes(levy_messages: DataFrame, payer_messages: DataFrame) -> DataFrame:
    """Streaming anti-join changelog: live levy records of registrations without a payer change.

    The levies of a registration are dealt out to ``LEVY_SHARES`` state entries,
    so that one with very many is spread. Its payer changes go to all of them.
    """
    def dealt(share: Column) -> Column:
        return F.concat_ws("-", state_entry("reg_id", STATE_ENTRIES // LEVY_SHARES), share).alias("entry")

    fields = as_record(*P.LEVY_RECORD, "seq")
    levy = decode.levy_changes(levy_messages).select(dealt(F.pmod(F.xxhash64(fields), F.lit(LEVY_SHARES))), as_record("reg_id", fields))
    payer = by_entry(decode.payer_changes(payer_messages).select(state_entry("reg_id", STATE_ENTRIES // LEVY_SHARES), as_record("reg_id")))
    payer = (payer.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(LEVY_SHARES - 1))))
             .select(F.concat_ws("-", "entry", "share").alias("entry"), "records"))
    return by_entry(levy).unionByName(payer).groupBy("entry").transformWithState(P.PendingOrphans(), LEVY_CHANGE, "Append", "None")


def total_changes(detail_changelog: DataFrame) -> DataFrame:
    """Streaming changelog of the totals per taxpayer, from a detail changelog stream."""
    rows = detail_changelog.select(state_entry("taxpayer_id"), as_record("taxpayer_id", "tax_amount", "change"))
    return by_entry(rows).groupBy("entry").transformWithState(
        P.RetractingSum("taxpayer_id", "tax_amount"), TOTAL_CHANGE, "Append", "None")


# Jobs over a warehouse folder: each runs its stream over everything landed
# so far, in a fresh run folder under the checkpoint root, and returns the
# stored result.

def _topic_streams(spark: SparkSession, folder: str, max_files: int | None = None):
    use_rocksdb_state(spark)
    return (landed_message_stream(spark, folder, LEVY_TOPIC_TABLE, max_files),
            landed_message_stream(spark, folder, PAYER_TOPIC_TABLE, max_files))


def _archives(spark: SparkSession, folder: str):
    return (read_table(spark, folder, LEVY_ARCHIVE_TABLE).select(*S.LEVY_FIELDS),
            read_table(spark, folder, PAYER_ARCHIVE_TABLE).select(*S.PAYER_FIELDS))


def run_detail_stream(spark: SparkSession, folder: str, run: str, idle_ms: int | None = None,
                      max_files: int | None = None, compact_every: int | None = None, entries: int | None = None,
                      write: Callable[[DataFrame, int], None] | None = None) -> BatchLog:
    """Run the detail stream into the changelog table ``{run}/detail_changes``; returns that table.

    Messages that cannot be decoded go to ``{run}/cdc_rejects``, by a stream of their own. With
    ``compact_every`` the changelog is compacted after each so many micro-batches. ``write`` replaces
    the function that stores a micro-batch in the changelog. ``entries`` is that of :func:`detail_changes`.
    """
    levy_msgs, payer_msgs = _topic_streams(spark, folder, max_files)
    run_available(rejected_messages(levy_msgs, payer_msgs).writeStream.format("parquet")
                  .option("path", f"{run}/cdc_rejects").option("checkpointLocation", f"{run}/checkpoints/rejects"))
    changes = detail_changes(levy_msgs, payer_msgs, *_archives(spark, folder), idle_ms=idle_ms, entries=entries)
    log = BatchLog(f"{run}/detail_changes", DETAIL_CHANGE)
    write = write or (log.writer() if idle_ms is None else write_after_restarts(log))

    def write_and_compact(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact(batch.sparkSession)

    run_available(changes.writeStream.foreachBatch(write_and_compact).option("checkpointLocation", f"{run}/checkpoints/detail"))
    return log


def run_total_stream(spark: SparkSession, detail_log: BatchLog, run: str, sink) -> None:
    """Run the totals stream over the detail changelog table into ``sink`` (a foreachBatch function)."""
    use_rocksdb_state(spark)
    schema = T.StructType(list(DETAIL_CHANGE.fields) + [T.StructField("batch_id", T.LongType())])
    changes = (spark.readStream.schema(schema).parquet(detail_log.path)
               .select(*DETAIL_CHANGE.names))
    writer = (total_changes(changes).writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{run}/checkpoints/totals"))
    run_available(writer)


def levy_detail_stream_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream both topics into the detail changelog; return its replay (the current detail)."""
    log = run_detail_stream(spark, folder, run or run_folder(spark, "levy_detail_stream"))
    return changelog.replay(log.read(spark), S.DETAIL_COLUMNS)


def levy_detail_stream_ttl_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The detail stream with registrations forgotten after 12 to 16 hours idle; returns its replay."""
    log = run_detail_stream(spark, folder, run or run_folder(spark, "levy_detail_stream_ttl"), idle_ms=DETAIL_IDLE_MS,
                            entries=STATE_ENTRIES)
    return changelog.replay(log.read(spark), S.DETAIL_COLUMNS)


def levy_detail_merge_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Merge each micro-batch of the detail changelog into a stored detail table; return the table."""
    run = run or run_folder(spark, "levy_detail_merge")
    table = PartedTable(f"{run}/levy_detail", S.DETAIL, ["reg_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.merge_changelog(batch, batch_id)
        finally:
            batch.unpersist()

    levy_msgs, payer_msgs = _topic_streams(spark, folder)
    run_available(detail_changes(levy_msgs, payer_msgs, *_archives(spark, folder)).writeStream.foreachBatch(merge)
                  .option("checkpointLocation", f"{run}/checkpoints/detail"))
    return table.read(spark)


def payer_total_stream_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Detail changelog stream, then a totals changelog stream over it; return the totals' replay."""
    run = run or run_folder(spark, "payer_total_stream")
    detail_log = run_detail_stream(spark, folder, run)
    totals = BatchLog(f"{run}/total_changes", TOTAL_CHANGE)
    run_total_stream(spark, detail_log, run, totals.writer())
    return changelog.replay(totals.read(spark), S.TOTAL_COLUMNS)


def payer_total_merge_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Upsert each micro-batch's changed totals into a stored table keyed by taxpayer; return it."""
    run = run or run_folder(spark, "payer_total_merge")
    detail_log = run_detail_stream(spark, folder, run)
    table = PartedTable(f"{run}/payer_total", S.PAYER_TOTAL, ["taxpayer_id"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        added = batch.where(F.col("change") == S.INSERT).select(*S.TOTAL_COLUMNS)
        removed = batch.where(F.col("change") == S.DELETE).select("taxpayer_id")
        batch.persist()
        try:
            table.upsert(added, removed, batch_id)
        finally:
            batch.unpersist()

    run_total_stream(spark, detail_log, run, upsert)
    return table.read(spark)


def stream_levy_latest_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Latest live levy versions kept current from the levy topic alone; returns the replay."""
    use_rocksdb_state(spark)
    run = run or run_folder(spark, "stream_levy_latest")
    log = BatchLog(f"{run}/changes", LEVY_CHANGE)
    levy_msgs = landed_message_stream(spark, folder, LEVY_TOPIC_TABLE)
    run_available(latest_levy_changes(levy_msgs).writeStream.foreachBatch(log.writer())
                  .option("checkpointLocation", f"{run}/checkpoints/latest"))
    return changelog.replay(log.read(spark), S.LEVY_FIELDS)


def stream_levy_orphans_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streamed anti-join of live levies against live payer changes; returns the replay."""
    use_rocksdb_state(spark)
    run = run or run_folder(spark, "stream_levy_orphans")
    log = BatchLog(f"{run}/changes", LEVY_CHANGE)
    levy_msgs, payer_msgs = _topic_streams(spark, folder)
    run_available(orphan_levy_changes(levy_msgs, payer_msgs).writeStream.foreachBatch(log.writer())
                  .option("checkpointLocation", f"{run}/checkpoints/orphans"))
    return changelog.replay(log.read(spark), S.LEVY_FIELDS)


def ingest_messages(levy_messages: DataFrame, payer_messages: DataFrame) -> DataFrame:
    """Both topics as one stream with each (topic, partition, offset) once, however late it is delivered again.

    Offsets are remembered as ranges, in a state entry for each ``OFFSET_RUN``
    of a partition, so that one busy partition still spreads over many tasks.
    """
    # Times travel as numbers, which no time zone changes.
    messages = levy_messages.unionByName(payer_messages).select(
        *(F.unix_micros(c).alias(c) if c == "broker_ts" else c for c in S.MESSAGE.names),
        F.floor(F.col("msg_offset") / OFFSET_RUN).alias("run"))
    numbered = T.StructType([T.StructField(f.name, T.LongType()) if f.name == "broker_ts" else f for f in S.MESSAGE]).add("run", "long")
    once = messages.groupBy("topic", "kafka_partition", "run").transformWithStateInPandas(P.SeenOffsets(), numbered, "Append", "None")
    return once.withColumn("broker_ts", F.timestamp_micros("broker_ts")).select(*S.MESSAGE.names)


def cdc_message_ingest_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Land both topics into a raw message table, each delivered message once; return the table."""
    run = run or run_folder(spark, "cdc_message_ingest")
    levy_msgs, payer_msgs = _topic_streams(spark, folder)
    out = f"{run}/messages"
    run_available(ingest_messages(levy_msgs, payer_msgs).writeStream.format("parquet")
                  .option("path", out).option("checkpointLocation", f"{run}/checkpoints/ingest")
                  .outputMode("append"))
    return spark.read.schema(S.MESSAGE).parquet(out)


class TypedChangeTables:
    """The typed levy and payer change tables and the quarantine, written per micro-batch."""

    LEVY_OUT = T.StructType(list(S.LEVY.fields) + [T.StructField("kafka_partition", T.IntegerType()),
                                                   T.StructField("msg_offset", T.LongType())])
    PAYER_OUT = T.StructType(list(S.PAYER.fields) + [T.StructField("kafka_partition", T.IntegerType()),
                                                     T.StructField("msg_offset", T.LongType())])
    REJECT = T.StructType([T.StructField("topic", T.StringType()),
                           T.StructField("kafka_partition", T.IntegerType()),
                           T.StructField("msg_offset", T.LongType()),
                           T.StructField("value", T.StringType()),
                           T.StructField("reason", T.StringType())])

    def __init__(self, root: str, levy_topic: str, payer_topic: str):
        self.levy = BatchLog(f"{root}/levy_changes", self.LEVY_OUT)
        self.payer = BatchLog(f"{root}/payer_changes", self.PAYER_OUT)
        self.rejects = BatchLog(f"{root}/quarantine", self.REJECT)
        self.levy_topic, self.payer_topic = levy_topic, payer_topic

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            lv = decode.decode_levy_messages(batch.where(F.col("topic") == self.levy_topic))
            py = decode.decode_payer_messages(batch.where(F.col("topic") == self.payer_topic))
            self.rejects.write(decode.rejected(lv).unionByName(decode.rejected(py)), batch_id)
            self.payer.write(py.where(F.col("reason").isNull()), batch_id)
            self.levy.write(lv.where(F.col("reason").isNull()), batch_id)
        finally:
            batch.unpersist()


LEVY_TOPIC = "tax.levy.cdc"
PAYER_TOPIC = "tax.payer.cdc"


def cdc_typed_stream_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Land both topics into typed change tables and a quarantine; return the levy change table."""
    run = run or run_folder(spark, "cdc_typed_stream")
    tables = TypedChangeTables(f"{run}/tables", LEVY_TOPIC, PAYER_TOPIC)
    levy_msgs, payer_msgs = _topic_streams(spark, folder)
    run_available(ingest_messages(levy_msgs, payer_msgs).writeStream.foreachBatch(tables.write)
                  .option("checkpointLocation", f"{run}/checkpoints/typed"))
    return tables.levy.read(spark).drop("batch_id")


def detail_to_database(spark: SparkSession, folder: str, run: str, url: str, table: str, staging_table: str,
                       properties: dict[str, str] | None = None) -> None:
    """Stream the detail changelog into a database table, insert only, each micro-batch once.

    Rows are ``taxpayer_id, reg_id, tax_amount, levy_id, item_code, change,
    batch_id``. Each micro-batch is staged, checked and published in one
    transaction that skips a batch id already stored.
    """
    from changeyard.sources.jdbc import publish_changelog_jdbc
    use_rocksdb_state(spark)
    levy_msgs, payer_msgs = _topic_streams(spark, folder)
    changes = detail_changes(levy_msgs, payer_msgs, *_archives(spark, folder))
    run_available(changes.writeStream.foreachBatch(
        lambda df, bid: publish_changelog_jdbc(df, bid, url, table, staging_table, properties))
        .option("checkpointLocation", f"{run}/checkpoints/detail_jdbc"))


def totals_to_database(spark: SparkSession, detail_log: BatchLog, run: str, url: str, table: str,
                       staging_table: str, properties: dict[str, str] | None = None) -> None:
    """Stream the totals changelog (``taxpayer_id, tax_amount, change, batch_id``) into a database table."""
    from changeyard.sources.jdbc import publish_changelog_jdbc
    run_total_stream(spark, detail_log, run,
                     lambda df, bid: publish_changelog_jdbc(df, bid, url, table, staging_table, properties))
