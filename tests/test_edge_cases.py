"""Small hand-built inputs for the decoders, latest versions, lookups and sums, odd rows included."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeyard import schemas as S
from changeyard.functions import decode, text
from changeyard.operators import aggregate, changelog, lookup
from changeyard.operators.versions import latest_versions
from changeyard.plans import orders, words


def _lines(spark, values):
    return spark.createDataFrame([(i, "a", v) for i, v in enumerate(values)], "line_id long, channel string, value string")


def test_order_decode_keeps_products_exactly_and_sets_bad_lines_aside(spark):
    lines = _lines(spark, ["1,beer,3,extra", "1,,3", '1,"x",3', "1,beer", "x,beer,3", " 2 ,pen, 4",
                           "1,big,99999999999", "", None])
    got = {r["line_id"]: (r["users"], r["product"], r["amount"]) for r in orders.decoded_lines(lines).collect()}
    assert got == {0: (1, "beer", 3), 1: (1, "", 3), 2: (1, '"x"', 3), 5: (2, "pen", 4)}
    bad = {r["line_id"] for r in orders.rejected_lines(lines).collect()}
    assert bad == {3, 4, 6, 7, 8}


def test_order_decode_fails_by_default(spark):
    with pytest.raises(Exception):
        decode.decode_orders(_lines(spark, ["1,beer"])).collect()


def test_levy_decode_reasons(spark):
    msgs = spark.createDataFrame(
        [("t", 0, i, None, v, datetime.datetime(2026, 3, 1)) for i, v in enumerate(
            ["1.50,A,L,R,d,I,7", " 2 ,A,L,R,d,I, 8 ", "x,A,L,R,d,I,7", "1.00,A,L,R,d,I,", "1,2,3", "", None,
             "3.00,A,L,R,d,I,9,extra,fields"])], S.MESSAGE)
    dec = decode.decode_levy_messages(msgs)
    reasons = {r["msg_offset"]: r["reason"] for r in dec.collect()}
    assert reasons == {0: None, 1: None, 2: "bad_number", 3: "bad_number", 4: "too_few_fields", 5: "empty",
                       6: "empty", 7: None}
    good = {r["msg_offset"]: (r["tax_amount"], r["seq"]) for r in decode.levy_changes(msgs).collect()}
    assert good == {0: (Decimal("1.50"), 7), 1: (Decimal("2.00"), 8), 7: (Decimal("3.00"), 9)}


def test_tokenize_splits_at_non_ascii_and_numbers_positions(spark):
    df = spark.createDataFrame([(1, " Héllo a_b, x1!"), (2, "   "), (3, "")], "line_id long, value string")
    got = [(r["line_id"], r["pos"], r["word"]) for r in text.tokenize(df, keep=("line_id",)).collect()]
    assert sorted(got) == [(1, 1, "h"), (1, 2, "llo"), (1, 3, "a_b"), (1, 4, "x1")]


def test_word_count_sums_to_token_count(spark):
    df = spark.createDataFrame([(1, "a b a"), (2, "B c")], "line_id long, value string")
    got = {r["word"]: r["count"] for r in words.count_words(df).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
    assert words.vocabulary(df).first()["n_words"] == 3


def test_latest_versions_rules(spark):
    rows = [
        ("R1", "I", 1, "old"), ("R1", "I", 2, "new"),          # newer wins
        ("R2", "I", 1, "x"), ("R2", "D", 2, "gone"),           # a newest delete hides the key
        ("R3", "I", 5, "a"), ("R3", "I", 5, "b"), ("R3", "I", 5, "b"),  # ties kept, copies once
        ("R4", "U", 3, "u"), ("R4", "I", 2, "older"),          # newest flag not I: key hidden
        (None, "I", 9, "nokey"), ("R5", "I", None, "noseq"),   # NULL key or sequence dropped
        ("R6", None, 4, "nullop"),
    ]
    df = spark.createDataFrame(rows, "reg_id string, op string, seq long, v string")
    got = sorted((r["reg_id"], r["v"]) for r in latest_versions(df, ["reg_id"]).collect())
    assert got == [("R1", "new"), ("R3", "a"), ("R3", "b")]


def test_anti_join_keeps_rows_with_null_key_and_lookup_fetches_once(spark):
    live = spark.createDataFrame([(None, 1), ("k", 2), ("k", 2), ("m", 3)], "reg_id string, v int")
    partner = spark.createDataFrame([("m",), (None,)], "reg_id string")
    got = sorted(lookup.orphans(live, partner).collect(), key=lambda r: (r[0] or "", r[1]))
    assert [tuple(r) for r in got] == [(None, 1), ("k", 2)]
    history = spark.createDataFrame([("k", 10), ("k", 10), ("k", 11), (None, 12), ("z", 13)], "reg_id string, h int")
    fetched = sorted(tuple(r) for r in lookup.fetch_history(history, live).collect())
    assert fetched == [("k", 10), ("k", 10), ("k", 11)]


def test_last_amount_uses_latest_order_or_zero(spark):
    t = datetime.datetime(2026, 1, 1)
    book = spark.createDataFrame(
        [(1, 7, "p", 5, t), (2, 7, "p", 9, t), (3, 8, "p", None, t + datetime.timedelta(days=1)),
         (4, 8, "p", 4, t), (5, None, "p", 6, t)], "order_id long, user_id int, product string, amount int, ordered_at timestamp")
    lines = spark.createDataFrame([(10, 7), (11, 8), (12, 9)], "line_id long, users int")
    got = {r["line_id"]: r["last_amount"] for r in orders.last_amounts(lines, book).collect()}
    assert got == {10: 9, 11: 0, 12: 0}


def test_sums_keep_cancelled_groups_and_null_groups(spark):
    df = spark.createDataFrame([("g", Decimal("5.00")), ("g", Decimal("-5.00")), (None, Decimal("1.00")),
                                ("n", None)], "k string, v decimal(18,2)")
    got = {r["k"]: r["v"] for r in aggregate.sum_by(df, ["k"], "v", "decimal(28,2)").collect()}
    assert got == {"g": Decimal("0.00"), None: Decimal("1.00"), "n": None}


def test_signed_sum_drops_emptied_groups(spark):
    ch = spark.createDataFrame([("a", Decimal("5.00"), "I"), ("a", Decimal("5.00"), "D"),
                                ("b", Decimal("2.00"), "I"), ("b", Decimal("-2.00"), "I")],
                               "k string, v decimal(18,2), change string")
    got = {r["k"]: r["v"] for r in aggregate.signed_sum(ch, ["k"], "v", "decimal(28,2)").collect()}
    assert got == {"b": Decimal("0.00")}


def test_diff_then_replay_gives_after(spark):
    before = spark.createDataFrame([("x", 1), ("x", 1), ("y", None), ("z", 3)], "a string, b int")
    after = spark.createDataFrame([("x", 1), ("y", None), ("w", 4), ("w", 4)], "a string, b int")
    d = changelog.diff(before, after)
    counts = sorted((r["a"], r["b"], r["change"]) for r in d.collect())
    assert counts == [("w", 4, "I"), ("w", 4, "I"), ("x", 1, "D"), ("z", 3, "D")]
    replayed = changelog.replay(before.withColumn("change", F.lit("I")).unionByName(d), ["a", "b"])
    assert sorted(map(tuple, replayed.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_keyed_diff_null_key_and_null_total(spark):
    b = spark.createDataFrame([(None, Decimal("1.00")), ("a", Decimal("2.00")), ("c", None)], "k string, v decimal(28,2)")
    a = spark.createDataFrame([(None, Decimal("1.00")), ("a", Decimal("3.00")), ("d", Decimal("0.00"))],
                              "k string, v decimal(28,2)")
    got = sorted((r["k"] or "", str(r["v"]), r["change"]) for r in changelog.keyed_diff(b, a, ["k"]).collect())
    assert got == [("a", "2.00", "D"), ("a", "3.00", "I"), ("c", "None", "D"), ("d", "0.00", "I")]


def test_format_and_text_fields(spark):
    df = spark.createDataFrame([(1, 5, "", 3)], "line_id long, users int, product string, amount int")
    assert orders.formatted(df).first()["value"] == "Order{user=5, product='', amount=3}"
    row = df.select(text.join_fields(F.col("users"), F.col("product"), F.col("amount")).alias("v")).first()
    assert row["v"] == "5,,3"


def test_decode_by_schema_never_rejects(spark):
    df = spark.createDataFrame([("1.5,abc, x ,9",), ("zz",), (None,)], "value string")
    got = [tuple(r) for r in decode.decode_by_schema(df, {"a": "DECIMAL(18,2)", "b": "string", "c": "String",
                                                          "d": "LONG", "e": "int"}).collect()]
    assert sorted(got, key=str) == sorted([(Decimal("1.50"), "abc", " x ", 9, None),
                                           (None, None, None, None, None)], key=str)
