"""Taxpayer groups, the recovery drill, and order lines landed from text."""

import datetime
import random
from collections import Counter

import pytest

from changeyard import schemas as S
from changeyard.operators.components import connected_groups
from changeyard.plans import holders
from changeyard.plans.warehouse import CdcInputs
from changeyard.sources.tables import read_table, table_path
from changeyard.streaming.lines import ingest_order_lines, run_pairs_within
from changeyard.streaming.recovery import recovery_drill
from tests.conftest import table_folder


def plain_groups(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_connected_groups(spark):
    """A long chain, a star, random ties, repeated ties and a node of its own."""
    rng = random.Random(1)
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(70)] + [("hub", f"s{i}") for i in range(50)]
    edges += [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(60)] + [("own", "own"), ("c000", "c001")]
    rng.shuffle(edges)
    found = connected_groups(spark.createDataFrame([*edges, (None, "x"), ("x", None)], "a string, b string")).collect()
    assert {r.node: r.root for r in found} == plain_groups(edges) and len(found) == len({r.node for r in found})
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_taxpayer_groups(spark):
    i = CdcInputs.load(spark, table_folder("odd"))
    rows = i.payer_archive.unionByName(i.payer_live()).where("op = 'I' and taxpayer_id != '' and reg_id != ''").collect()
    ties = plain_groups([("t" + r.taxpayer_id, "~" + r.reg_id) for r in rows])
    want = {t[1:]: g[1:] for t, g in ties.items() if t[0] == "t"}
    sizes = Counter(want.values())
    found = holders.taxpayer_groups_job(spark, table_folder("odd")).collect()
    assert {r.taxpayer_id: (r.group_id, r.group_size) for r in found} == {t: (g, sizes[g]) for t, g in want.items()}
    assert len(found) == len(want) and max(sizes.values()) > 1


def test_recovery_drill(spark, tmp_path):
    folder = str(tmp_path / "tables")
    for name in ("levy_changes", "payer_changes", "levy_archive", "payer_archive"):
        read_table(spark, table_folder("odd"), name).repartition(3).write.parquet(table_path(folder, name))
    rows = recovery_drill(spark, folder, at_batch=2).collect()
    assert rows and all(r.replayed_count == r.batch_count > 0 for r in rows)
    with pytest.raises(ValueError, match="no micro-batch 9"):
        recovery_drill(spark, folder, at_batch=9)


def test_order_lines_from_text(spark, tmp_path):
    """Made-up order lines; only a line feed ends one, and equal lines all count."""
    texts = {"a": "7,tea,5\n7,tea,5\n\nbroken\n8,a\rb,6\n", "b": "9,, 3\n"}
    for step, more in enumerate(["", "1,rye,2\n"]):
        for channel, text in texts.items():
            (tmp_path / channel).mkdir(exist_ok=True)
            (tmp_path / channel / f"{step}.txt").write_bytes((text if step == 0 else more).encode())
        found = ingest_order_lines(spark, {c: str(tmp_path / c) for c in "ab"}, str(tmp_path / "run"), max_files=1)
    assert Counter(map(tuple, found.collect())) == Counter(
        [("a", 7, "tea", 5)] * 2 + [("a", 8, "a\rb", 6), ("b", 9, "", 3), ("a", 1, "rye", 2), ("b", 1, "rye", 2)])
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "run/rejected_lines")).collect()) == ["", "broken"]


def test_late_lines_pair_up_without_reading_other_hours(spark, tmp_path):
    noon = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc)
    rng = random.Random(6)
    lines = [(i, rng.choice("ab"), 1, "x", rng.randrange(3), noon + datetime.timedelta(seconds=rng.randrange(40_000))) for i in range(600)]
    schema = "line_id long, channel string, users int, product string, amount int, received_at timestamp"
    for part in range(3):
        spark.createDataFrame(lines[part::3], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "lines"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "lines"))
    found = run_pairs_within(stream, str(tmp_path / "run"), 360).read(spark)
    want = Counter((a[0], b[0]) for a in lines for b in lines
                   if a[1] == "a" and b[1] == "b" and a[4] == b[4] and abs((a[5] - b[5]).total_seconds()) <= 360)
    assert Counter((r.a_line_id, r.b_line_id) for r in found.collect()) == want and len(want) > 100
