"""Stream jobs over landings split into several files, one micro-batch per file, equal the batch answers."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard import schemas as S
from changeyard.operators import changelog, lookup
from changeyard.operators.versions import latest_versions
from changeyard.plans import orders, warehouse, words
from changeyard.sources.messages import landed_message_stream
from changeyard.sources.tables import read_table_stream
from changeyard.streaming import cdc
from changeyard.streaming import orders as stream_orders
from changeyard.streaming import words as stream_words
from changeyard.streaming.runner import run_available, use_rocksdb_state
from changeyard.streaming.sinks import BatchLog
from tests.conftest import rows_of, table_folder

PIECES = 4


@pytest.fixture(scope="module")
def split_folder(spark):
    """A copy of the odd tables with the streamed tables split into several files."""
    src = table_folder("odd")
    out = tempfile.mkdtemp(prefix="split-landing-")
    for t in ["levy_changes", "payer_changes", "order_events", "doc_lines"]:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        df.repartition(PIECES).write.parquet(f"{out}/{t}.parquet")
    for t in ["levy_archive", "payer_archive", "order_book"]:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    return out


def _batches(log, spark):
    return sorted(r["batch_id"] for r in log.read(spark).select("batch_id").distinct().collect())


def test_detail_stream_over_many_batches(spark, split_folder):
    run = tempfile.mkdtemp(prefix="detail-")
    log = cdc.run_detail_stream(spark, split_folder, run, max_files=1)
    changes = log.read(spark)
    assert len(_batches(log, spark)) >= PIECES
    got = rows_of(changelog.replay(changes, S.DETAIL_COLUMNS))
    assert got == rows_of(warehouse.levy_detail_job(spark, split_folder))
    for b in _batches(log, spark):
        upto = changelog.net_counts(changes.where(F.col("batch_id") <= b), S.DETAIL_COLUMNS)
        assert upto.where(F.col("net") < 0).count() == 0
        within = changes.where(F.col("batch_id") == b).groupBy(*S.DETAIL_COLUMNS).agg(
            F.countDistinct("change").alias("kinds"))
        assert within.where(F.col("kinds") > 1).count() == 0


def test_totals_stream_over_many_batches(spark, split_folder):
    run = tempfile.mkdtemp(prefix="totals-")
    detail_log = cdc.run_detail_stream(spark, split_folder, run, max_files=1)
    totals = BatchLog(f"{run}/totals", cdc.TOTAL_CHANGE)
    cdc.run_total_stream(spark, detail_log, run, totals.writer())
    net = changelog.net_counts(totals.read(spark), S.TOTAL_COLUMNS)
    assert net.where((F.col("net") < 0) | (F.col("net") > 1)).count() == 0
    got = rows_of(changelog.replay(totals.read(spark), S.TOTAL_COLUMNS))
    assert got == rows_of(warehouse.payer_total_job(spark, split_folder))


def _run_changes(spark, df, schema, name):
    use_rocksdb_state(spark)
    run = tempfile.mkdtemp(prefix=name + "-")
    log = BatchLog(f"{run}/changes", schema)
    run_available(df.writeStream.foreachBatch(log.writer()).option("checkpointLocation", f"{run}/ck"))
    return log.read(spark)


def test_latest_levy_stream_over_many_batches(spark, split_folder):
    msgs = landed_message_stream(spark, split_folder, "levy_changes", 1)
    changes = _run_changes(spark, cdc.latest_levy_changes(msgs), cdc.LEVY_CHANGE, "latest")
    i = warehouse.CdcInputs.load(spark, split_folder)
    assert rows_of(changelog.replay(changes, S.LEVY_FIELDS)) == rows_of(latest_versions(i.levy_live(), ["reg_id"]))


def test_orphan_stream_over_many_batches(spark, split_folder):
    lv = landed_message_stream(spark, split_folder, "levy_changes", 1)
    py = landed_message_stream(spark, split_folder, "payer_changes", 1)
    changes = _run_changes(spark, cdc.orphan_levy_changes(lv, py), cdc.LEVY_CHANGE, "orphans")
    i = warehouse.CdcInputs.load(spark, split_folder)
    assert rows_of(changelog.replay(changes, S.LEVY_FIELDS)) == rows_of(lookup.orphans(i.levy_live(), i.payer_live()))


def test_pair_counts_over_many_batches(spark, split_folder):
    lines = stream_orders.decoded_stream(read_table_stream(spark, split_folder, "order_events",
                                                           max_files_per_trigger=1))
    schema = T.StructType([T.StructField("users", T.IntegerType()), T.StructField("pairs", T.LongType())])
    deltas = _run_changes(spark, stream_orders.pair_count_deltas(lines), schema, "pairs")
    dec = orders.order_decode_job(spark, split_folder)
    a = dec.where("channel = 'a'").alias("a")
    b = dec.where("channel = 'b'").alias("b")
    want = Counter()
    for r in a.join(b, F.col("a.amount") == F.col("b.amount")).select("a.users").collect():
        want[r[0]] += 1
    got = Counter()
    for r in deltas.collect():
        got[r["users"]] += r["pairs"]
    assert +got == want


def test_word_count_stream_over_many_batches(spark, split_folder):
    counts = stream_words.running_counts(read_table_stream(spark, split_folder, "doc_lines",
                                                          max_files_per_trigger=1))
    run = tempfile.mkdtemp(prefix="words-")
    log = BatchLog(f"{run}/counts", stream_words.COUNT)
    run_available(counts.writeStream.outputMode("update").foreachBatch(log.writer())
                  .option("checkpointLocation", f"{run}/ck"))
    assert rows_of(stream_words.current_counts(log.read(spark))) == rows_of(words.word_count_job(spark, split_folder))
