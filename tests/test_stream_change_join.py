"""The streaming change join of two made-up tables, step by step, equals the batch join."""

from __future__ import annotations

from changeyard.operators import changelog
from changeyard.plans.generic import ChangeSide, change_join
from changeyard.sources.tables import read_parquet_stream, read_table
from changeyard.streaming.change_join import StreamSide, run_change_join
from tests.conftest import rows_of

LOANS = "book long, reader string, fee decimal(9,2), seq long, op string"
SHELVES = "title long, shelf string, seq long, op string"
SELECT = [("book", 0, "book"), ("reader", 0, "reader"), ("shelf", 1, "shelf")]

#: (new loans, new shelves, all changes that the step brings)
STEPS = [
    ([(1, "ann", None, 5, "I")], [(None, "x", 9, "I")], {(1, "ann", "a", "I"): 1}),
    ([(1, "bob", None, 6, "I"), (1, "cy", None, 6, "I"), (1, "cy", None, 6, "I")], [],
     {(1, "ann", "a", "D"): 1, (1, "bob", "a", "I"): 1, (1, "cy", "a", "I"): 1}),
    ([(1, "old", None, 2, "I"), (3, "eve", None, None, "I")], [(2, "b", 4, "I")], {(2, "dan", "b", "I"): 1}),
    ([(2, "dan", None, 9, "D")], [(1, None, 7, "I")],
     {(1, "bob", "a", "D"): 1, (1, "cy", "a", "D"): 1, (1, "bob", None, "I"): 1, (1, "cy", None, "I"): 1,
      (2, "dan", "b", "D"): 1}),
]


def test_stream_equals_batch_after_every_step(spark, tmp_path):
    folder, run = str(tmp_path / "tables"), str(tmp_path / "run")
    loan_history = spark.createDataFrame([(1, "zoe", None, 1, "I"), (2, "dan", None, 3, "I")], LOANS)
    shelf_history = spark.createDataFrame([(1, "a", 1, "I"), (2, "z", 1, "I")], SHELVES)
    seen = 0
    for loans, shelves, expected in STEPS:
        for name, rows, schema in (("loans", loans, LOANS), ("shelves", shelves, SHELVES)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        live = [read_table(spark, folder, name) for name in ("loans", "shelves")]
        streams = [read_parquet_stream(spark, f"{folder}/{name}.parquet", df.schema)
                   for name, df in zip(("loans", "shelves"), live)]
        log = run_change_join(StreamSide(streams[0], loan_history, ["book"]),
                              StreamSide(streams[1], shelf_history, ["title"]), SELECT, run).read(spark)
        assert rows_of(log.where(f"batch_id >= {seen}").drop("batch_id")) == expected
        seen = log.agg({"batch_id": "max"}).first()[0] + 1
        batch = change_join(ChangeSide(live[0], loan_history, ["book"], {"book": "book", "reader": "reader"}),
                            ChangeSide(live[1], shelf_history, ["title"], {"shelf": "shelf"}), [("book", "title")])
        assert rows_of(changelog.replay(log, ["book", "reader", "shelf"])) == rows_of(batch)
