"""Plan checks: batch jobs stay on the JVM, prune columns and pre-reduce before shuffles."""

import pytest
from pyspark.sql import functions as F

from changeyard.operators import lookup
from changeyard.operators.versions import latest_versions
from changeyard.plans import warehouse
from changeyard.streaming import cdc
from tests.conftest import table_folder


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_or_cartesian_product(spark):
    plan = _plan(warehouse.levy_detail(warehouse.CdcInputs.load(spark, table_folder("sf0.001"))))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_latest_versions_limits_each_group_before_the_shuffle(spark):
    i = warehouse.CdcInputs.load(spark, table_folder("sf0.001"))
    plan = _plan(latest_versions(i.levy_archive, ["reg_id"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_archive_scan_reads_only_needed_columns(spark):
    i = warehouse.CdcInputs.load(spark, table_folder("sf0.001"))
    plan = _plan(i.levy_archive.select("reg_id", "seq").where("seq > 0"))
    assert "ReadSchema: struct<reg_id:string,seq:bigint>" in plan
    assert "PushedFilters" in plan


@pytest.fixture
def eager_splits(spark):
    """Settings under which Spark joins by shuffles and splits a key of some kilobytes."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _hot(spark):
    """Rows of which a third have the same registration."""
    return spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("reg_id"),
        F.sha1(F.col("id").cast("string")).alias("levy_id"), F.lit("10101").alias("item_code"),
        F.lit(1).cast("decimal(18,2)").alias("tax_amount"))


def test_hot_registration_is_split_in_lookups(spark, eager_splits):
    few = spark.range(100).select(F.col("id").cast("string").alias("reg_id")).union(spark.sql("select 'hot'"))
    for found, rows in ((lookup.fetch_history(_hot(spark), few), 20_000 + 66), (lookup.orphans(_hot(spark), few), 40_000 - 66)):
        assert len(found.collect()) == rows
        assert "skew=true" in _plan(found)


def test_levies_of_a_hot_registration_are_dealt_out(spark, eager_splits):
    payers = spark.createDataFrame([("t", "hot"), ("u", "1")], "taxpayer_id string, reg_id string")
    found = warehouse.join_detail(payers, _hot(spark), spread=warehouse.SPREAD)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = found.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == 20_001
    assert max(t["count"] for t in tasks) < 10_000


def test_each_line_is_split_once(spark):
    for job in (warehouse.levy_decode_job, warehouse.payer_decode_job):
        plan = job(spark, table_folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1


def test_history_is_fetched_once_for_a_registration_of_many_partitions(spark):
    rows = spark.range(0, 400, 1, 8).select(F.concat(F.lit("R"), F.col("id") % 5).alias("reg_id"))
    assert sorted(r.reg_id for r in cdc.touched_registrations(rows).collect()) == ["R0", "R1", "R2", "R3", "R4"]
