"""A hand-worked nine-step change scenario, run in batch and as a stream restarted after every step.

All registrations, taxpayers and amounts below are made up for the test.
"""

import datetime
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from changeyard import schemas as S
from changeyard.operators import changelog
from changeyard.plans import warehouse
from changeyard.streaming import cdc

PAYER_HISTORY = ["T1,R1,20190101,I,1", "T2,R2,20190101,I,1", "T4,R4,20190101,I,1"]
LEVY_HISTORY = ["100.00,A,L1,R1,20190101,I,1", "50.00,B,L2,R2,20190101,I,1", "70.00,A,L4,R4,20190101,I,1"]

# (side, line, detail changes of the step, totals afterwards)
STEPS = [
    ("levy", "120.00,A,L1,R1,20190301,I,9", [("T1", "R1", "120.00", "L1", "A", "I")], {"T1": "120.00"}),
    ("payer", "T1,R2,20190301,I,2", [("T1", "R2", "50.00", "L2", "B", "I")], {"T1": "170.00"}),
    ("levy", "130.00,A,L1,R1,20190302,I,10",
     [("T1", "R1", "120.00", "L1", "A", "D"), ("T1", "R1", "130.00", "L1", "A", "I")], {"T1": "180.00"}),
    ("levy", "5.00,C,L3,R3,20190302,I,1", [], {"T1": "180.00"}),
    ("payer", "T3,R3,20190303,I,1", [("T3", "R3", "5.00", "L3", "C", "I")], {"T1": "180.00", "T3": "5.00"}),
    ("payer", "T1,R1,20190303,D,2", [("T1", "R1", "130.00", "L1", "A", "D")], {"T1": "50.00", "T3": "5.00"}),
    ("levy", "7.00,C,L5,R3,20190304,I,1", [("T3", "R3", "7.00", "L5", "C", "I")], {"T1": "50.00", "T3": "12.00"}),
    ("levy", "999.00,B,L2,R2,20181201,I,0", [], {"T1": "50.00", "T3": "12.00"}),
    ("levy", "50.00,B,L2,R2,20190305,D,2", [("T1", "R2", "50.00", "L2", "B", "D")], {"T3": "12.00"}),
]
TOPIC = {"levy": "tax.levy.cdc", "payer": "tax.payer.cdc"}


def _message(side, line, offset):
    return (TOPIC[side], 0, offset, None, line, datetime.datetime(2019, 3, 1) + datetime.timedelta(minutes=offset))


def _archive_rows(lines, levy):
    out = []
    for line in lines:
        f = line.split(",")
        if levy:
            out.append((Decimal(f[0]), f[1], f[2], f[3], f[4], f[5], int(f[6])))
        else:
            out.append((f[0], f[1], f[2], f[3], int(f[4])))
    return out


@pytest.fixture()
def landing(spark):
    folder = tempfile.mkdtemp(prefix="cdc-scenario-")
    spark.createDataFrame(_archive_rows(LEVY_HISTORY, True), S.LEVY).coalesce(1).write.parquet(
        f"{folder}/levy_archive.parquet")
    spark.createDataFrame(_archive_rows(PAYER_HISTORY, False), S.PAYER).coalesce(1).write.parquet(
        f"{folder}/payer_archive.parquet")
    for t in ("levy_changes", "payer_changes"):
        spark.createDataFrame([], S.MESSAGE).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder


def _land(spark, folder, side, line, offset):
    spark.createDataFrame([_message(side, line, offset)], S.MESSAGE).coalesce(1).write.mode("append").parquet(
        f"{folder}/{side}_changes.parquet")


def _detail(rows):
    return Counter((r[0], r[1], str(r[2]), r[3], r[4]) for r in rows)


def _expected_detail(upto):
    state = Counter()
    for _, _, changes, _ in STEPS[:upto]:
        for c in changes:
            state[c[:5]] += 1 if c[5] == "I" else -1
    return +state


def test_batch_after_every_step(spark, landing):
    for i, (side, line, _, totals) in enumerate(STEPS, start=1):
        _land(spark, landing, side, line, i)
        assert _detail(warehouse.levy_detail_job(spark, landing).collect()) == _expected_detail(i)
        got = {r["taxpayer_id"]: str(r["tax_amount"]) for r in warehouse.payer_total_job(spark, landing).collect()}
        assert got == totals


def test_stream_restarted_after_every_step(spark, landing):
    run = tempfile.mkdtemp(prefix="cdc-stream-")
    seen = 0
    for i, (side, line, changes, _) in enumerate(STEPS, start=1):
        _land(spark, landing, side, line, i)
        log = cdc.run_detail_stream(spark, landing, run)
        all_changes = log.read(spark)
        new = [r for r in all_changes.collect() if r["batch_id"] >= seen]
        seen = max([r["batch_id"] for r in all_changes.collect()] + [seen - 1]) + 1
        got = Counter((r[0], r[1], str(r[2]), r[3], r[4], r[5]) for r in new)
        assert got == Counter(changes), f"step {i}"
        replayed = changelog.replay(all_changes, S.DETAIL_COLUMNS).collect()
        assert _detail(replayed) == _expected_detail(i)
    # A second run over the same checkpoint finds nothing new and writes nothing twice.
    before = log.read(spark).count()
    cdc.run_detail_stream(spark, landing, run)
    assert log.read(spark).count() == before
