"""Tables that micro-batches keep current: only touched parts are rewritten, and logs can be compacted."""

import os
from collections import Counter

from changeyard import schemas as S
from changeyard.streaming.cdc import TOTAL_CHANGE
from changeyard.streaming.sinks import BatchLog, PartedTable
from tests.conftest import rows_of


def totals(spark, rows):
    return spark.createDataFrame(rows, "taxpayer_id string, tax_amount double, change string").selectExpr(
        "taxpayer_id", "cast(tax_amount as decimal(28,2)) tax_amount", "change")


def test_only_touched_parts_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "table")
    table = PartedTable(path, S.PAYER_TOTAL, ["taxpayer_id"], parts=8)
    first = [(f"T{i}", float(i), "I") for i in range(40)] + [(None, 5.0, "I"), ("T1", 1.0, "I")]
    assert table.merge_changelog(totals(spark, first), 0)
    before = table.current(spark)
    change = totals(spark, [("T1", 1.0, "D"), ("T1", 9.0, "I"), (None, 5.0, "D")])
    assert table.merge_changelog(change, 1) and not table.merge_changelog(change, 1)
    after = table.current(spark)
    assert 1 <= sum(before[p] != after.get(p) for p in before) <= 2
    want = Counter(r[:2] for r in first) - Counter([("T1", 1.0), (None, 5.0)]) + Counter([("T1", 9.0)])
    assert {(k, float(v)): n for (k, v), n in rows_of(table.read(spark)).items()} == want
    # Another run goes on with the parts it finds, and the first version's folders go after one more batch.
    again = PartedTable(path, S.PAYER_TOTAL, ["taxpayer_id"], parts=3)
    gone = [f for p, f in before.items() if after.get(p) != f]
    assert all(os.path.exists(f"{path}/{f}") for f in gone)
    assert table.merge_changelog(totals(spark, [("T2", 0.5, "I")]), 2) and again.current(spark) and again.parts == 8
    assert not any(os.path.exists(f"{path}/{f}") for f in gone)


def test_upsert_replaces_keys(spark, tmp_path):
    table = PartedTable(str(tmp_path / "table"), S.PAYER_TOTAL, ["taxpayer_id"], parts=4)
    none = totals(spark, []).select("taxpayer_id")
    table.upsert(totals(spark, [("A", 1.0, "I"), ("B", 2.0, "I"), (None, 3.0, "I")]), none, 0)
    table.upsert(totals(spark, [("A", 4.0, "I")]), totals(spark, [(None, 0.0, "D"), ("C", 0.0, "D")]).select("taxpayer_id"), 1)
    assert sorted((r[0], float(r[1])) for r in table.read(spark).collect()) == [("A", 4.0), ("B", 2.0)]
    table.upsert(totals(spark, []), totals(spark, [("A", 0.0, "D"), ("B", 0.0, "D")]).select("taxpayer_id"), 2)
    assert table.read(spark).count() == 0 and table.versions(spark) == [0, 1, 2]


def test_compacted_log_restores_the_same_rows(spark, tmp_path):
    log = BatchLog(str(tmp_path / "log"), TOTAL_CHANGE)
    assert log.compact(spark) is None
    batches = [[("A", 1.0, "I"), ("A", 1.0, "I"), ("B", 2.0, "I")], [("A", 1.0, "D"), ("B", 2.0, "D")], [("C", 3.0, "I")]]
    for number, rows in enumerate(batches):
        log.write(totals(spark, rows), number)
        if number == 1:
            # A compaction that died halfway leaves nothing that counts; doing it again changes nothing.
            totals(spark, rows).write.parquet(f"{log.path}/_unfinished/dead")
            assert log.compact(spark) == 1 and log.compact(spark) == 1 and log.snapshots(spark) == [1]
    want = {("A", 1): 1, ("C", 3): 1}
    assert {(r[0], int(r[1])): r.net for r in log.net_counts(spark).collect()} == want
    assert log.read(spark).count() == 6 and log.read(spark, after=1).count() == 1
    files = " ".join(log.net_counts(spark).inputFiles())
    assert "batch_id=2" in files and "batch_id=1" not in files and "batch_id=0" not in files
    assert log.compact(spark) == 2
    assert {(r[0], int(r[1])): r.net for r in log.net_counts(spark).collect()} == want
