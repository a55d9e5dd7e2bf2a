"""Stateful streams whose keys share state entries: few entries for many keys, and the same answers."""

import json

import pyarrow as pa
import pytest

from changeyard import schemas as S
from changeyard.operators import changelog
from changeyard.streaming import cdc, orders
from changeyard.streaming.runner import STATE_ENTRIES
from tests.conftest import rows_of
from tests.test_resume import land, land_changes

KEYS = 3 * STATE_ENTRIES


@pytest.fixture
def folder(spark, tmp_path):
    """Tables without history, and one payer message that does not decode."""
    out = str(tmp_path / "tables")
    spark.createDataFrame([], S.LEVY).write.parquet(f"{out}/levy_archive.parquet")
    spark.createDataFrame([("T", f"R{i}", "20260101", "I", 1) for i in range(KEYS)], S.PAYER).write.parquet(f"{out}/payer_archive.parquet")
    land_changes(spark, out, "payer_changes", 0, ["broken"])
    return out


def entries(spark, checkpoint, variable, operator=0):
    return (spark.read.format("statestore").option("operatorId", operator).option("stateVarName", variable)
            .load(checkpoint).collect())


def test_registrations_share_entries(spark, folder, tmp_path):
    run = str(tmp_path / "run")
    land_changes(spark, folder, "levy_changes", 0, [f"{i}.00,10101,L,R{i},20260301,I,5" for i in range(KEYS)])
    log = cdc.run_detail_stream(spark, folder, run)
    assert rows_of(changelog.replay(log.read(spark), ["reg_id", "tax_amount"])) == {(f"R{i}", i): 1 for i in range(KEYS)}
    state = entries(spark, f"{run}/checkpoints/detail", "versions")
    assert len(state) <= STATE_ENTRIES and sum(len(json.loads(r.value[0])) for r in state) == KEYS
    totals = cdc.BatchLog(f"{run}/totals", cdc.TOTAL_CHANGE)
    cdc.run_total_stream(spark, log, run, totals.writer())
    assert rows_of(changelog.replay(totals.read(spark), S.TOTAL_COLUMNS)) == {("T", KEYS * (KEYS - 1) // 2): 1}


def test_registrations_of_one_entry_are_forgotten_one_by_one(spark, folder, tmp_path):
    """R1 is idle for a day while R2 goes on, and comes back."""
    run = str(tmp_path / "run")
    steps = [(0, "R1", 120, {"R1": 120}, {"R1"}), (24, "R2", 7, {"R1": 120, "R2": 7}, {"R2"}),
             (25, "R1", 130, {"R1": 130, "R2": 7}, {"R1", "R2"})]
    for offset, (hours, reg_id, amount, want, remembered) in enumerate(steps):
        land_changes(spark, folder, "levy_changes", offset, [f"{amount}.00,10101,L,{reg_id},20260301,I,{offset + 5}"], hours)
        log = cdc.run_detail_stream(spark, folder, run, idle_ms=cdc.DETAIL_IDLE_MS, entries=1)
        assert rows_of(changelog.replay(log.read(spark), ["reg_id", "tax_amount"])) == {row: 1 for row in want.items()}
        (state,) = entries(spark, f"{run}/checkpoints/detail", "versions")
        assert {v["reg_id"] for v in json.loads(state.value[0])} == remembered


def test_levies_of_one_registration_are_dealt_out(spark, folder, tmp_path):
    """All wait in several entries, and all are withdrawn when the payer change arrives."""
    run = str(tmp_path / "run")
    land_changes(spark, folder, "levy_changes", 0, [f"{i}.00,10101,L,R,20260301,I,{i}" for i in range(200)] * 2)
    assert rows_of(cdc.stream_levy_orphans_job(spark, folder, run).select("seq")) == {(i,): 1 for i in range(200)}
    held = [len(texts) for r in entries(spark, f"{run}/checkpoints/orphans", "pending_records") for _, texts in json.loads(r.value[0])]
    assert len(held) == cdc.LEVY_SHARES and sum(held) == 200
    land_changes(spark, folder, "payer_changes", 1, ["T,R,20260301,I,5"])
    land_changes(spark, folder, "levy_changes", 400, ["7.50,10101,L,R,20260301,I,900"])
    assert cdc.stream_levy_orphans_job(spark, folder, run).count() == 0


def test_amounts_and_users_share_entries(spark, tmp_path):
    tables, run = str(tmp_path / "tables"), str(tmp_path / "run")
    land(spark, tables, [(2 * i + (c == "b"), c, f"{i},tea,{i}", 0) for i in range(KEYS) for c in "ab"])
    users, counts = orders.run_pair_counts(spark, tables, run)
    assert rows_of(users.read(spark).select("users", "pairs")) == {(i, 1): 1 for i in range(KEYS)}
    assert counts.read(spark).first().pair_count == KEYS
    for operator, variable in ((0, "sums"), (1, "counts")):
        assert 0 < len(entries(spark, f"{run}/checkpoints/counts", variable, operator)) <= STATE_ENTRIES


def test_versions_of_several_batches_are_reduced_together():
    """A task sends one row for an entry, with the top sequence of all its batches and the last arrival."""
    def batch(*rows):
        kind = pa.schema([("entry", pa.string()), ("side", pa.string()), ("reg_id", pa.string()), ("seq", pa.int64()),
                          ("arrived_ms", pa.int64()), ("record", pa.string())])
        return pa.RecordBatch.from_pylist([dict(zip(kind.names, row)) for row in rows], schema=kind)

    batches = [batch(("1", "L", "R", 4, 90, '"old"'), ("1", "P", "R", 1, None, '"payer"')), batch(),
               batch(("1", "L", "R", 5, 70, '"a"'), ("1", "L", "R", 5, 80, '"a"'), ("1", "L", "R", 5, 60, '"b"'), ("2", "L", "S", 1, 10, '"c"'))]
    (joined,) = cdc._local_top(iter(batches))
    found = {row["entry"]: sorted(json.loads(row["records"]), key=str) for row in joined.to_pylist()}
    assert found == {"1": [[90, 5, "a"], [90, 5, "b"], [None, 1, "payer"]], "2": [[10, 1, "c"]]}
