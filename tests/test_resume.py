"""Stream jobs that stop, go on in the same run folder, or get a batch twice."""

from __future__ import annotations

import datetime

import numpy as np

from changeyard import schemas as S
from changeyard.operators import changelog
from changeyard.streaming import cdc, orders
from changeyard.streaming.processors import add_offsets
from changeyard.streaming.sinks import BatchLog
from tests.conftest import rows_of

NOON = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc)


def land(spark, folder, lines):
    """Made-up order lines (id, channel, value, minutes after noon), landed as one more file."""
    rows = [(i, c, v, NOON + datetime.timedelta(minutes=m)) for i, c, v, m in lines]
    (spark.createDataFrame(rows, "line_id long, channel string, value string, received_at timestamp")
     .coalesce(1).write.mode("append").parquet(f"{folder}/order_events.parquet"))


def test_order_jobs_go_on_after_a_stop(spark, tmp_path):
    folder, run = str(tmp_path / "tables"), str(tmp_path / "run")
    land(spark, folder, [(1, "a", "7,tea,5", 0), (2, "b", "8,rye,5", 3)])
    assert orders.order_pairs_windowed_job(spark, folder, f"{run}/w").count() == 1
    assert orders.order_pair_count_job(spark, folder, f"{run}/c").first()[0] == 1
    # The new line was received four hours before the newest one, near a line that arrived long ago.
    land(spark, folder, [(3, "a", "9,oil,6", 240)])
    land(spark, folder, [(4, "b", "8,fig,5", -2)])
    found = {(r.a_line_id, r.b_line_id) for r in orders.order_pairs_windowed_job(spark, folder, f"{run}/w").collect()}
    assert found == {(1, 2), (1, 4)}
    assert orders.order_pair_count_job(spark, folder, f"{run}/c").first()[0] == 2


def test_running_counts_after_each_batch(spark, tmp_path):
    folder = str(tmp_path / "tables")
    for i in range(4):
        land(spark, folder, [(2 * i, "a", "7,tea,5", i), (2 * i + 1, "b", "8,rye,5", i)])
    land(spark, folder, [(9, "a", "8,tea,6", 5)])
    users, counts = orders.run_pair_counts(spark, folder, str(tmp_path / "run"), max_files=1)
    assert sorted((r.batch_id, r.pair_count) for r in counts.read(spark).collect())[:5] == [(0, 1), (1, 4), (2, 9), (3, 16), (4, 16)]
    # A micro-batch publishes only the users whose count it changes.
    assert rows_of(users.read(spark).where("batch_id >= 2").select("pairs", "change", "batch_id")) == {
        (4, "D", 2): 1, (9, "I", 2): 1, (9, "D", 3): 1, (16, "I", 3): 1}


def test_totals_count_a_batch_once(spark, tmp_path):
    log = BatchLog(str(tmp_path / "run/detail_changes"), cdc.DETAIL_CHANGE)
    row = {"taxpayer_id": "T", "reg_id": "R", "levy_id": "L", "item_code": "1", "change": "I"}
    batch = spark.createDataFrame([row], "taxpayer_id string, reg_id string, levy_id string, item_code string, change string")
    batch = batch.selectExpr("*", "cast(5 as decimal(18,2)) as tax_amount")
    totals = BatchLog(str(tmp_path / "run/total_changes"), cdc.TOTAL_CHANGE)
    # A first attempt died after its data was written: nothing of it is in the log.
    batch.select(*cdc.DETAIL_CHANGE.names).write.parquet(str(tmp_path / "run/detail_changes/_unfinished/dead"))
    assert log.write(batch, 0) and not log.write(batch, 0)
    for _ in range(2):
        cdc.run_total_stream(spark, log, str(tmp_path / "run"), totals.writer())
        assert [float(r.tax_amount) for r in changelog.replay(totals.read(spark), S.TOTAL_COLUMNS).collect()] == [5.0]
    assert rows_of(log.read(spark).select("batch_id")) == {(0,): 1}


def land_changes(spark, folder, table, offset, lines, hours=0):
    """Made-up change messages, landed as one more file."""
    at = NOON + datetime.timedelta(hours=hours)
    rows = [("topic", 0, offset + i, None, line, at) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, S.MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_forgotten_registration_comes_back(spark, tmp_path):
    """R is idle for a day while S goes on; its state is gone by then, and its old row is withdrawn when it returns."""
    folder, run = str(tmp_path / "tables"), str(tmp_path / "run")
    spark.createDataFrame([], S.LEVY).write.parquet(f"{folder}/levy_archive.parquet")
    spark.createDataFrame([("T", "R", "20260101", "I", 1), ("U", "S", "20260101", "I", 1)], S.PAYER).write.parquet(
        f"{folder}/payer_archive.parquet")
    land_changes(spark, folder, "payer_changes", 0, ["broken"])
    steps = [(0, "R", "120.00", {"T": "120.00"}, {"R"}), (24, "S", "7.00", {"T": "120.00", "U": "7.00"}, {"S"}),
             (25, "R", "130.00", {"T": "130.00", "U": "7.00"}, {"R", "S"})]
    for offset, (hours, reg_id, amount, want, remembered) in enumerate(steps):
        land_changes(spark, folder, "levy_changes", offset, [f"{amount},10101,L,{reg_id},20260301,I,{offset + 5}"], hours)
        log = cdc.run_detail_stream(spark, folder, run, idle_ms=cdc.DETAIL_IDLE_MS)
        current = changelog.replay(log.read(spark), S.DETAIL_COLUMNS).collect()
        assert {r.taxpayer_id: str(r.tax_amount) for r in current} == want
        state = spark.read.format("statestore").option("stateVarName", "versions").load(f"{run}/checkpoints/detail")
        assert {r.key[0] for r in state.collect()} == remembered
    assert [r.value for r in spark.read.parquet(f"{run}/cdc_rejects").collect()] == ["broken"]


def test_offsets_merge_into_ranges():
    rng, seen, borders = np.random.default_rng(5), set(), np.empty(0, np.int64)
    for _ in range(60):
        new = np.array(sorted(set(rng.integers(0, 300, 12).tolist()) - seen), np.int64)
        seen |= set(new.tolist())
        borders = add_offsets(borders, rng.permutation(new))
        assert {o for a, b in borders.reshape(-1, 2).tolist() for o in range(a, b)} == seen
        assert (np.diff(borders) > 0).all()


def test_messages_delivered_again_after_a_stop(spark, tmp_path, monkeypatch):
    """Every message is stored once, and what is remembered of them shrinks as gaps close."""
    monkeypatch.setattr(cdc, "OFFSET_RUN", 100)
    folder, run = str(tmp_path / "tables"), str(tmp_path / "run")
    land_changes(spark, folder, "payer_changes", 0, [None, ""])
    # First offset and number of messages of each delivery; 40 to 49 come late, after 50 to 149.
    deliveries, seen = [(0, 40), (50, 100), (20, 15), (40, 10), (0, 150)], set()
    for hours, (first, count) in enumerate(deliveries):
        land_changes(spark, folder, "levy_changes", first, [f" line {first + i}" for i in range(count)], -hours)
        seen |= set(range(first, first + count))
        # The payer message with the same topic, partition and offset is the same message.
        found = cdc.cdc_message_ingest_job(spark, folder, run).collect()
        assert sorted(r.msg_offset for r in found) == sorted(seen)
        assert all(r.value == f" line {r.msg_offset}" for r in found if r.msg_offset > 1 and r.msg_key is None)
    state = spark.read.format("statestore").option("stateVarName", "borders").load(f"{run}/checkpoints/ingest").collect()
    ranges = sorted(np.frombuffer(bytes(r.value[0]), np.int64).tolist() for r in state)
    assert ranges == [[0, 100], [100, 150]]
    assert {r.broker_ts.minute for r in found} == {0}
