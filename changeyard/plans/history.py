"""Warehouse jobs over all versions, archived and live, each with the time it was current.

A version counts from its load date. It is current until a higher sequence of
its registration is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard import schemas as S
from changeyard.plans.warehouse import CdcInputs
from changeyard.sources.tables import write_table
from changeyard.workspace import run_folder


def load_date(etl_date: Column | str) -> Column:
    """The date as ``yyyymmdd``, dashes removed; null unless that is eight digits."""
    plain = F.translate(etl_date, "-", "")
    return F.when(plain.rlike(r"\A[0-9]{8}\z"), plain)


def dated_versions(live: DataFrame, archive: DataFrame, since: Column) -> DataFrame:
    """Distinct live and archived records with ``since``; those without it, a registration or a sequence are left out."""
    return (live.unionByName(archive).distinct().withColumn("since", since)
            .where("since is not null and reg_id is not null and seq is not null"))


def current_spans(versions: DataFrame) -> DataFrame:
    """Live versions that were ever current, from ``since`` until before ``until`` (null: still).

    Only the highest sequence of each registration and time is ordered, so a
    registration with very many versions stays small. Its versions are then
    joined by registration and sequence, which spreads them.
    """
    order = Window.partitionBy("reg_id").orderBy("first")
    tops = (versions.groupBy("reg_id", F.col("since").alias("first")).agg(F.max("seq").alias("seq"))
            .withColumn("before", F.max("seq").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .where("before is null or seq > before")
            .withColumn("until", F.lead("first").over(order)).drop("before"))
    return (versions.where(F.col("op") == S.LIVE_OP).join(tops, ["reg_id", "seq"])
            .where("since >= first and (until is null or since < until)").drop("first"))


def levy_taxpayers_as_of(inputs: CdcInputs) -> DataFrame:
    """Every live levy version with the taxpayer who held its registration when it was loaded (null: nobody)."""
    since = load_date("etl_date")
    levies = (dated_versions(inputs.levy_live(), inputs.levy_archive, since).where(F.col("op") == S.LIVE_OP)
              .withColumnRenamed("since", "load_date"))
    holders = (current_spans(dated_versions(inputs.payer_live(), inputs.payer_archive, since))
               .select("taxpayer_id", F.col("reg_id").alias("held"), "since", "until"))
    held = ((F.col("reg_id") == F.col("held")) & (F.col("load_date") >= F.col("since"))
            & (F.col("until").isNull() | (F.col("load_date") < F.col("until"))))
    return (levies.join(holders, held, "left")
            .select("taxpayer_id", "reg_id", "tax_amount", "levy_id", "item_code", "load_date", "seq"))


def month_end_totals(inputs: CdcInputs) -> DataFrame:
    """Total per taxpayer at the end of every load month (``yyyymm``), as far as the taxpayer had any levy.

    Totals are summed up from what each month adds and takes away, so the
    warehouse is not rebuilt for every month. The list of months, at most one
    for each six-digit number, passes through the driver.
    """
    month = F.left(load_date("etl_date"), F.lit(6))
    levies = dated_versions(inputs.levy_live(), inputs.levy_archive, month)
    payers = dated_versions(inputs.payer_live(), inputs.payer_archive, month)
    months = sorted(r[0] for r in levies.select("since").union(payers.select("since")).distinct().collect())
    levy = current_spans(levies).select("reg_id", "tax_amount", "since", "until").alias("l")
    payer = current_spans(payers).select("reg_id", "taxpayer_id", "since", "until").alias("p")
    pairs = (levy.join(payer, "reg_id")
             .select("taxpayer_id", "tax_amount", F.greatest("l.since", "p.since").alias("since"),
                     F.least("l.until", "p.until").alias("until"))
             .where("until is null or since < until"))
    known = F.col("tax_amount").isNotNull().cast("long")
    changes = (pairs.select("taxpayer_id", F.col("since").alias("month"), F.lit(1).alias("pairs"),
                            known.alias("known"), "tax_amount")
               .union(pairs.where("until is not null")
                      .select("taxpayer_id", "until", F.lit(-1), -known, -F.col("tax_amount")))
               .groupBy("taxpayer_id", "month")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("pairs", "known", "tax_amount")]))
    order = Window.partitionBy("taxpayer_id").orderBy("month")
    totals = changes.select("taxpayer_id", "month", F.lead("month").over(order).alias("next"),
                            *[F.sum(c).over(order).alias(c) for c in ("pairs", "known", "tax_amount")])
    covered = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<string>"),
                       lambda m: (m >= F.col("month")) & (F.col("next").isNull() | (m < F.col("next"))))
    return (totals.where("pairs > 0").withColumn("month", F.explode(covered))
            .select("month", "taxpayer_id", F.when(F.col("known") > 0, F.col("tax_amount")).cast(S.TOTAL).alias("tax_amount")))


def refreshed_archive(archive: DataFrame, live: DataFrame) -> DataFrame:
    """The archive as stored, and once each the live records that equal none of its rows."""
    return archive.unionByName(live.select(*archive.columns).subtract(archive))


def archive_refresh_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Fold the live changes into new copies of both archives; returns the new levy archive.

    The new tables lie in ``run``, a new folder, under the names of the old
    ones, so that the next warehouse run can read them with newer messages only.
    """
    run = run or run_folder(spark, "archive_refresh")
    inputs = CdcInputs.load(spark, folder)
    write_table(refreshed_archive(inputs.payer_archive, inputs.payer_live()), run, "payer_archive")
    return write_table(refreshed_archive(inputs.levy_archive, inputs.levy_live()), run, "levy_archive")


def levy_taxpayer_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every live levy version with its taxpayer at the time, not the present one."""
    return levy_taxpayers_as_of(CdcInputs.load(spark, folder))


def payer_total_month_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per taxpayer at the end of every load month, from all versions."""
    return month_end_totals(CdcInputs.load(spark, folder))
